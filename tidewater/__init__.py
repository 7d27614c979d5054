"""tidewater: batch and streaming data jobs on Spark DataFrames.

The package turns raw files and message streams into clean, checked, queryable
tables: it ingests CSV and JSON in batches or as they arrive, refines invoice
data through bronze, silver and gold layers, feeds a live table and a
replayable archive from one event stream, runs configurable data-quality
checks, and reports on sales, users and sessions.

Layout:

* ``functions`` - Column expressions (strict casts, JSON checks, money).
* ``sources``   - readers for files, tables and message streams.
* ``sinks``     - table declaration, loading modes and load history.
* ``operators`` - ``DataFrame -> DataFrame`` transforms and reports.
* ``plans``     - end-to-end batch jobs that chain operators and sinks.
* ``streaming`` - Structured Streaming jobs over landed messages and files.
* ``jobs``      - one ``(spark, data_dir) -> DataFrame`` entry per job;
  ``python -m tidewater --list`` lists them and runs one.
"""

__version__ = "0.1.0"
