"""Job entry points: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder that holds the landed tables as
``<name>.parquet``. Jobs that write keep their tables, exports and
checkpoints in a new folder below the session's shared checkpoint folder
(``spark.checkpoint.dir``), in a database of their own, so runs never
collide. Each job sets the session time zone to UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import activity, baskets, contacts, customers, events, history, invoices, journeys, quality, sales, weather
from tidewater.plans import adhoc, event_loads, medallion, quality_run
from tidewater.session import fresh_dir, fresh_name, use_utc
from tidewater.sinks.keyed import KeyedTable
from tidewater.sinks.tables import TableSpec, append_table, declare_table, external_partitioned_table
from tidewater.sources.tables import landed_stream, landed_table
from tidewater.streaming import events as event_streams
from tidewater.streaming import ingest
from tidewater.streaming.common import run_until_caught_up


# ---------------------------------------------------------------- invoices

def _raw_invoices(spark: SparkSession, data_dir: str, table: str = "invoice_lines") -> DataFrame:
    """Raw invoice lines, held to the fixed raw layout."""
    raw = landed_table(spark, data_dir, table)
    return raw.select(*[F.col(f.name).cast(f.dataType) for f in invoices.RAW_SCHEMA.fields])


def _medallion_config(spark: SparkSession, label: str) -> medallion.MedallionConfig:
    root = fresh_dir(spark, label)
    return medallion.MedallionConfig(database=fresh_name(label), database_location=f"{root}/warehouse",
                                     export_path=f"{root}/gold_export")


def invoice_csv_to_daily_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoice lines written as day-partitioned Parquet, read back."""
    use_utc(spark)
    dst = fresh_dir(spark, "invoice_daily") + "/data"
    medallion.csv_to_partitioned(_raw_invoices(spark, data_dir), dst)
    schema = ", ".join(f"{c} {t}" for c, t in invoices.TYPED_COLUMNS) + \
        ", InvoiceTimestamp timestamp, partition_date date"
    return spark.read.schema(schema).parquet(dst)


def invoice_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per day of the daily invoice Parquet, queried in place as an external table."""
    use_utc(spark)
    root = fresh_dir(spark, "invoice_partitions")
    medallion.csv_to_partitioned(_raw_invoices(spark, data_dir), f"{root}/data")
    db = fresh_name("invoice_partitions")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/warehouse'")
    columns = ", ".join(f"{c} {t}" for c, t in invoices.TYPED_COLUMNS) + ", InvoiceTimestamp timestamp"
    name = f"{db}.invoice_daily"
    external_partitioned_table(spark, name, f"{root}/data", columns, "partition_date date")
    return spark.table(name).groupBy("partition_date").agg(F.count(F.lit(1)).alias("row_count"))


def invoice_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze table after a full refresh from the raw lines."""
    use_utc(spark)
    cfg = _medallion_config(spark, "invoice_bronze")
    medallion.load_bronze(spark, _raw_invoices(spark, data_dir), cfg)
    return spark.table(cfg.table(cfg.bronze)).select(*[c for c, _ in invoices.BRONZE_COLUMNS])


def invoice_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table after bronze and a first silver load."""
    use_utc(spark)
    cfg = _medallion_config(spark, "invoice_silver")
    medallion.load_bronze(spark, _raw_invoices(spark, data_dir), cfg)
    medallion.load_silver(spark, cfg)
    return spark.table(cfg.table(cfg.silver)).select(*[c for c, _ in invoices.SILVER_COLUMNS])


def invoice_silver_partition_rerun(spark: SparkSession, data_dir: str, start: str = "2021-06-01",
                                   end: str = "2021-06-14") -> DataFrame:
    """Silver after a full load and a rerun over the days start..end."""
    use_utc(spark)
    cfg = _medallion_config(spark, "invoice_silver_rerun")
    medallion.load_bronze(spark, _raw_invoices(spark, data_dir), cfg)
    medallion.load_silver(spark, cfg)
    medallion.load_silver(spark, cfg, days=(start, end))
    return spark.table(cfg.table(cfg.silver)).select(*[c for c, _ in invoices.SILVER_COLUMNS])


def _gold_after_load(spark: SparkSession, data_dir: str, label: str) -> tuple[medallion.MedallionConfig, DataFrame]:
    cfg = _medallion_config(spark, label)
    medallion.load_bronze(spark, _raw_invoices(spark, data_dir), cfg)
    medallion.load_silver(spark, cfg)
    medallion.load_gold(spark, cfg)
    return cfg, spark.table(cfg.table(cfg.gold)).select(*[c for c, _ in invoices.GOLD_COLUMNS])


def invoice_gold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold table after bronze, silver and gold loads."""
    use_utc(spark)
    return _gold_after_load(spark, data_dir, "invoice_gold")[1]


def invoice_additions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver's lines and gold's totals by month, after late lines were added to the stored layers."""
    use_utc(spark)
    cfg, _ = _gold_after_load(spark, data_dir, "invoice_additions")
    medallion.add_lines(spark, _raw_invoices(spark, data_dir, "invoice_additions"), cfg)
    return medallion.monthly_state(spark, cfg)


def invoice_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold report, newest month first, computed in one pass over the lines."""
    use_utc(spark)
    gold = invoices.monthly_sales(invoices.cleanse(invoices.type_lines(_raw_invoices(spark, data_dir))))
    return invoices.monthly_report(gold)


def invoice_gold_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold monthly totals next to totals recomputed from silver."""
    use_utc(spark)
    cfg, gold = _gold_after_load(spark, data_dir, "invoice_reconcile")
    return invoices.reconcile_gold(spark.table(cfg.table(cfg.silver)), gold)


def invoice_medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All layers, the flat export of gold and its external table; returns the export."""
    use_utc(spark)
    cfg = _medallion_config(spark, "invoice_medallion")
    name = medallion.run_medallion(spark, _raw_invoices(spark, data_dir), cfg)
    return spark.table(name).select(*[c for c, _ in invoices.GOLD_COLUMNS])


def invoice_monthly_unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals with distinct invoices, over cleansed lines (no writes)."""
    use_utc(spark)
    return invoices.monthly_unique_orders(invoices.cleanse(invoices.type_lines(_raw_invoices(spark, data_dir))))


# ------------------------------------------------------------ event history

def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_table(spark, data_dir, "event_history")


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per event type over the whole history, most frequent first."""
    use_utc(spark)
    return activity.event_type_counts(_history(spark, data_dir))


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per event date, in date order."""
    use_utc(spark)
    return activity.daily_event_counts(_history(spark, data_dir))


def events_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per user id (NULL one group)."""
    use_utc(spark)
    return activity.events_per_user(_history(spark, data_dir))


def events_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per supplied session id (NULL one group)."""
    use_utc(spark)
    return activity.events_per_session(_history(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k users with the most events; ties by id, NULL first."""
    use_utc(spark)
    return activity.top_users(_history(spark, data_dir), k)


def top_sessions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k sessions with the most events; ties by id, NULL first."""
    use_utc(spark)
    return activity.top_sessions(_history(spark, data_dir), k)


def earliest_events_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n events by time (NULL first), event id and load."""
    use_utc(spark)
    return activity.earliest_events(_history(spark, data_dir), n)


def event_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of basic, user and session statistics over the whole history."""
    use_utc(spark)
    return activity.activity_report(_history(spark, data_dir))


def event_history_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per event_date partition of the history."""
    use_utc(spark)
    return activity.partition_counts(_history(spark, data_dir), ["event_date"])


def late_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per history partition: rows, rows that happened on an earlier UTC day, and their share."""
    use_utc(spark)
    return activity.late_event_counts(_history(spark, data_dir))


def approx_daily_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per event date, with a fixed-size sketch per date."""
    use_utc(spark)
    return activity.approx_daily_unique_users(_history(spark, data_dir))


def approx_events_per_user_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of events per user."""
    use_utc(spark)
    return activity.approx_events_per_user_percentiles(_history(spark, data_dir))


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: events, first and last event time and span in seconds."""
    use_utc(spark)
    return activity.session_durations(_history(spark, data_dir))


def event_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load of the append-only history: rows added, partitions touched, first and last day."""
    use_utc(spark)
    return history.load_history(_history(spark, data_dir))


def event_history_as_of(spark: SparkSession, data_dir: str, load_id: int = 2024021501) -> DataFrame:
    """The history as it stood right after a given load."""
    use_utc(spark)
    return history.read_as_of(_history(spark, data_dir), load_id)


def _archive_day(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """One day of the landed archive; the day filter reaches the Parquet scan."""
    archive = landed_table(spark, data_dir, "event_archive")
    return archive.where(F.col("archive_date") == F.lit(day).cast("date")).select("line", "file_name")


def event_day_load(spark: SparkSession, data_dir: str, day: str = "2024-03-05",
                   load_id: int = 2024030501) -> DataFrame:
    """Append one archive day to a history table; returns the rows appended."""
    use_utc(spark)
    root = fresh_dir(spark, "event_day_load")
    db = fresh_name("event_history")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/warehouse'")
    table = f"{db}.event_history"
    event_loads.load_event_day(spark, _archive_day(spark, data_dir, day), table, day, load_id)
    return spark.table(table).where(F.col("load_id") == load_id).select(*events.HISTORY_NAMES)


# ------------------------------------------------------------ event streams

def _event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_stream(spark, data_dir, "site_events")


def event_speed_layer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events into a live table until caught up; returns the live table."""
    use_utc(spark)
    root = fresh_dir(spark, "speed_layer")
    db = fresh_name("live")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/warehouse'")
    table = f"{db}.live_events"
    run_until_caught_up(event_streams.start_speed_layer(_event_messages(spark, data_dir), table,
                                                        f"{root}/checkpoint"))
    return spark.table(table).select(*events.FLAT_NAMES)


def event_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events into the JSON-lines archive; returns the archive read back."""
    use_utc(spark)
    root = fresh_dir(spark, "archive")
    run_until_caught_up(event_streams.start_archive(_event_messages(spark, data_dir), f"{root}/archive",
                                                    f"{root}/checkpoint"))
    return event_streams.read_archive(spark, f"{root}/archive")


def _fan_out(spark: SparkSession, data_dir: str) -> str:
    root = fresh_dir(spark, "fan_out")
    run_until_caught_up(event_streams.start_fan_out(
        _event_messages(spark, data_dir), f"{root}/live", f"{root}/archive", f"{root}/dead_letters",
        f"{root}/checkpoint"))
    return root


def event_fan_out_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan the event stream out to live table, archive and dead letters; returns the live table."""
    use_utc(spark)
    root = _fan_out(spark, data_dir)
    return event_streams.read_live(spark, f"{root}/live")


def event_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages with payload and reason, stored by the dead-letter stream."""
    use_utc(spark)
    root = fresh_dir(spark, "dead_letters")
    run_until_caught_up(event_streams.start_dead_letters(_event_messages(spark, data_dir), f"{root}/data",
                                                         f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/data").select("message_id", "payload", "reason")


def dead_letter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per publish day and reason."""
    use_utc(spark)
    return events.dead_letter_counts(landed_table(spark, data_dir, "site_events"))


def events_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live events and revenue per country and device type."""
    use_utc(spark)
    return events.live_events_by_country(landed_table(spark, data_dir, "site_events"))


def live_archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a fan-out run, compare the live table with the archive read back."""
    use_utc(spark)
    root = _fan_out(spark, data_dir)
    live = event_streams.read_live(spark, f"{root}/live")
    archive = event_streams.read_archive(spark, f"{root}/archive").select(*events.FLAT_NAMES)
    return events.reconcile(live, archive)


def recent_event_metrics(spark: SparkSession, data_dir: str,
                         now: dt.datetime = dt.datetime(2024, 3, 31, 12, 0, 0)) -> DataFrame:
    """Per event type, count and average price of live events in the hour before ``now``.

    Live rows are derived from the messages as the speed layer derives them;
    the time filter runs before deduplication, so only recent messages are
    shuffled.
    """
    use_utc(spark)
    return events.recent_live_metrics(landed_table(spark, data_dir, "site_events"), now)


# ------------------------------------------------------------ quality

QUALITY_AS_OF = dt.date(2024, 3, 10)


def _quality_tables(spark: SparkSession, data_dir: str, rules: DataFrame) -> dict[str, DataFrame]:
    names = [r["table_name"] for r in rules.select("table_name").distinct().collect()]
    return {n: landed_table(spark, data_dir, n) for n in names}


def dq_daily_check_run(spark: SparkSession, data_dir: str, as_of: dt.date = QUALITY_AS_OF,
                       now: dt.datetime | None = None) -> DataFrame:
    """Run the configured checks and append them to a result log; returns this run's rows."""
    use_utc(spark)
    now = now or dt.datetime.now(dt.timezone.utc)
    rules = landed_table(spark, data_dir, "dq_rules")
    root = fresh_dir(spark, "dq")
    db = fresh_name("dq")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/warehouse'")
    return quality_run.run_daily_checks(spark, rules, _quality_tables(spark, data_dir, rules), as_of, now,
                                        f"{db}.dq_results")


def dq_quality_gate(spark: SparkSession, data_dir: str, as_of: dt.date = QUALITY_AS_OF,
                    null_threshold: float = 0.1, duplicate_threshold: float = 0.05) -> DataFrame:
    """Pass or fail each null and duplicate check against its threshold."""
    use_utc(spark)
    rules = landed_table(spark, data_dir, "dq_rules")
    now = dt.datetime.now(dt.timezone.utc)
    results = quality.run_checks(_quality_tables(spark, data_dir, rules), quality.rules_from_table(rules),
                                 as_of, now)
    return quality.quality_gate(results, null_threshold, duplicate_threshold)


def dq_check_backfill(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """The configured checks for every day of each table's partition column, in one pass per table."""
    use_utc(spark)
    now = now or dt.datetime.now(dt.timezone.utc)
    rules = landed_table(spark, data_dir, "dq_rules")
    return quality.run_checks_by_day(_quality_tables(spark, data_dir, rules), quality.rules_from_table(rules), now)


# ------------------------------------------------------------ weather, actions, contacts

def weather_rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed weather responses that give no observation, with the reason."""
    use_utc(spark)
    return weather.rejected_responses(landed_table(spark, data_dir, "weather_responses"))


def weather_latest_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest accepted observation of each location."""
    use_utc(spark)
    return weather.latest_by_location(weather.extract_observations(landed_table(spark, data_dir, "weather_responses")))


def weather_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed responses into the snapshot history; returns the history."""
    use_utc(spark)
    root = fresh_dir(spark, "weather")
    run_until_caught_up(ingest.start_weather_ingest(landed_stream(spark, data_dir, "weather_responses"),
                                                    f"{root}/snapshots", f"{root}/rejected",
                                                    f"{root}/checkpoint"))
    schema = ", ".join(f"{c} {t}" for c, t in weather.OBSERVATION_COLUMNS)
    return spark.read.schema(schema).parquet(f"{root}/snapshots").select(*[c for c, _ in weather.OBSERVATION_COLUMNS])


def action_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream user-action messages into the actions table; returns the table."""
    use_utc(spark)
    root = fresh_dir(spark, "actions")
    db = fresh_name("actions")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/warehouse'")
    table = f"{db}.actions"
    run_until_caught_up(ingest.start_action_ingest(landed_stream(spark, data_dir, "action_messages"), table,
                                                   f"{root}/checkpoint"))
    return spark.table(table).select("user_id", "action", "timestamp")


def contact_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream arriving contact files into the contacts table; returns the table."""
    use_utc(spark)
    root = fresh_dir(spark, "contacts")
    run_until_caught_up(ingest.start_contact_ingest(landed_stream(spark, data_dir, "contact_uploads"),
                                                    f"{root}/contacts", f"{root}/failed", f"{root}/checkpoint"))
    schema = ", ".join(f"{c} {t}" for c, t in contacts.CONTACT_COLUMNS)
    return spark.read.schema(schema).parquet(f"{root}/contacts").select(*[c for c, _ in contacts.CONTACT_COLUMNS])


def contact_failed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact uploads that cannot load because an id is not an integer, with the bad line count."""
    use_utc(spark)
    return contacts.failed_uploads(landed_table(spark, data_dir, "contact_uploads"))


def contact_batch_load(spark: SparkSession, data_dir: str, file_path: str | None = None) -> DataFrame:
    """Load one named contact file on request (its latest upload), appending.

    Without ``file_path`` the path of the first upload is used. A row whose
    id is not an integer fails the load and nothing is appended.
    """
    use_utc(spark)
    uploads = landed_table(spark, data_dir, "contact_uploads")
    if file_path is None:
        first = uploads.orderBy("arrived_at", "upload_id").select("file_path").limit(1).collect()
        if not first:
            raise ValueError("there are no uploads")
        file_path = first[0]["file_path"]
    latest = contacts.latest_uploads(uploads.where(F.col("file_path") == F.lit(file_path)))
    root = fresh_dir(spark, "contact_batch")
    db = fresh_name("contacts")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/warehouse'")
    table = f"{db}.contacts"
    declare_table(spark, TableSpec(table, contacts.CONTACT_COLUMNS))
    append_table(contacts.contacts_or_fail(latest), spark, table)
    return spark.table(table)


def landed_file_inventory(spark: SparkSession, data_dir: str, prefix: str = "incoming/contacts/") -> DataFrame:
    """Current data files under a path prefix, with arrival time and size."""
    use_utc(spark)
    return contacts.landed_file_inventory(landed_table(spark, data_dir, "contact_uploads"), prefix)


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature and wind per location, each observation once."""
    use_utc(spark)
    return weather.daily_summary(weather.extract_observations(landed_table(spark, data_dir, "weather_responses")))


def action_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the user actions into a stored table of actions and users per hour and action; returns it."""
    use_utc(spark)
    root = fresh_dir(spark, "action_counts")
    run_until_caught_up(ingest.start_action_counts(landed_stream(spark, data_dir, "action_messages"), f"{root}/counts", f"{root}/checkpoint"))
    return ingest.action_tables(spark, f"{root}/counts")[1].read()


def contact_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the contact uploads into the stored contacts table; returns the current record of each contact."""
    use_utc(spark)
    root = fresh_dir(spark, "contact_master")
    records = KeyedTable(spark, f"{root}/records", contacts.RECORDS, ["id"])
    run_until_caught_up(ingest.start_contact_upsert(landed_stream(spark, data_dir, "contact_uploads"), records, f"{root}/failed", f"{root}/checkpoint"))
    return records.read().select("id", "name", "email", "upload_id")


def contact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts of different ids that share an email."""
    return contacts.shared_emails(landed_table(spark, data_dir, "contact_directory"))


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_table(spark, data_dir, "customer_profiles").unionByName(landed_table(spark, data_dir, "customer_profile_updates"))


def customer_profile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per customer, gaps of the latest one filled from earlier ones."""
    return customers.merged_profiles(_profiles(spark, data_dir))


def customer_profile_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of each customer as versions with the period in which each was valid."""
    return customers.profile_versions(_profiles(spark, data_dir))


def customer_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of one country who may have been entered twice, as their names differ by one edit at most."""
    return customers.similar_names(_profiles(spark, data_dir))


def customer_profile_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the customer records by the configured rules into a clean and a quarantine table; returns the rules broken."""
    use_utc(spark)
    db = fresh_name("quarantine")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{fresh_dir(spark, 'quarantine')}'")
    rules = quality.rules_from_table(landed_table(spark, data_dir, "dq_rules").where("table_name = 'customer_profiles'"))
    quality_run.quarantine(landed_table(spark, data_dir, "customer_profiles"), rules, f"{db}.clean", f"{db}.quarantine")
    broken = spark.table(f"{db}.quarantine").select("record_id", "customer_id", F.explode("broken_rules").alias("rule"))
    return broken.select("record_id", "rule.rule_id", "rule.check_name", "customer_id")


def event_inactivity_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Stream the site events into a stored table of user sessions, which end by inactivity; returns it."""
    use_utc(spark)
    root = fresh_dir(spark, "sessions")
    sessions = KeyedTable(spark, f"{root}/sessions", journeys.SESSION_COLUMNS, ["user_id"])
    run_until_caught_up(ingest.start_session_updates(_event_messages(spark, data_dir), sessions, f"{root}/checkpoint", gap_minutes))
    return sessions.read()


def order_preceding_views(spark: SparkSession, data_dir: str, minutes: int = 30) -> DataFrame:
    """Each order with the products its user viewed in the ``minutes`` before."""
    use_utc(spark)
    parsed = events.valid_events(landed_table(spark, data_dir, "site_events"), F.current_timestamp(), keep=("message_id",))
    # Orders and views both start from these rows: parse the messages once.
    path = fresh_dir(spark, "orders_and_views")
    (parsed.select("message_id", "event_type", "user_id", "event_timestamp", "product").where("event_type in ('order_placed', 'product_view')")
     .distinct().write.parquet(path))
    found = journeys.preceding_views(spark.read.parquet(path), minutes)
    return found.select("order_id", "user_id", "ordered_at", "ordered_product", "view_id", "viewed_at", "viewed_product")


def event_funnel(spark: SparkSession, data_dir: str, steps: tuple[str, ...] = ("product_view", "cart_add", "order_placed"),
                 hours: int = 24) -> DataFrame:
    """How many users go from a product view to the cart and on to an order within a day."""
    use_utc(spark)
    return journeys.funnel(_history(spark, data_dir), steps, hours)


def event_active_users_by_range(spark: SparkSession, data_dir: str, ranges: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Active users of ranges of days, by default the 1, 7 and 28 days up to each day, from stored daily summaries."""
    use_utc(spark)
    daily = event_loads.renew_daily_users(_history(spark, data_dir), fresh_dir(spark, "daily_users"))
    wanted = activity.trailing_ranges(daily) if ranges is None else spark.createDataFrame(ranges, "first_day date, last_day date")
    return activity.active_users(wanted, daily)


def invoice_addition_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each added invoice line with the last price its product was sold at before."""
    use_utc(spark)
    return invoices.last_sale_prices(landed_table(spark, data_dir, "invoice_additions"), _raw_invoices(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str, support: str = "0.02") -> DataFrame:
    """Sets of products that stand together on at least a share ``support`` of all invoices."""
    added = landed_table(spark, data_dir, "invoice_additions").select(*invoices.RAW_COLUMNS)
    path = fresh_dir(spark, "invoice_products")
    baskets.invoice_products(_raw_invoices(spark, data_dir).union(added)).write.parquet(path)
    return baskets.frequent_sets(spark.read.parquet(path), support)


def serving_layer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and users per day and event type, from the history and the live events together."""
    use_utc(spark)
    live = events.valid_events(landed_table(spark, data_dir, "site_events"), F.current_timestamp())
    return events.serving_layer_report(_history(spark, data_dir), live)


def invoice_late_lines(spark: SparkSession, data_dir: str, days_before: int = 7) -> DataFrame:
    """Per month, invoice lines dated well before the other lines of their invoice."""
    use_utc(spark)
    added = landed_table(spark, data_dir, "invoice_additions").select(*invoices.RAW_COLUMNS)
    return invoices.late_lines(_raw_invoices(spark, data_dir).union(added), days_before)


def dq_results_trend(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    """Each logged quality check run with its change and recent mean."""
    use_utc(spark)
    return quality.results_trend(landed_table(spark, data_dir, "dq_result_log"), n)


# ------------------------------------------------------------ sales

def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_table(spark, data_dir, "sales_orders")


def orders_in_region(spark: SparkSession, data_dir: str, region: str = "Nordmark") -> DataFrame:
    """All order lines of one region."""
    return sales.orders_in_region(_sales(spark, data_dir), region)


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per region (NULL one group)."""
    return sales.revenue_by(_sales(spark, data_dir), ["region"])


def revenue_in_month(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 2) -> DataFrame:
    """Total revenue of one calendar month of one year."""
    return sales.revenue_in_month(_sales(spark, data_dir), year, month)


def unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct customer names."""
    return sales.unique_customers(_sales(spark, data_dir))


def units_sold(spark: SparkSession, data_dir: str, product: str = "kestrel notebook 14") -> DataFrame:
    """Units sold of one product, matching the name regardless of case and outer spaces."""
    return sales.units_sold(_sales(spark, data_dir), product)


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue, distinct orders and revenue per order."""
    return sales.average_order_value(_sales(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k customers with the most revenue; ties by name."""
    return sales.top_customers(_sales(spark, data_dir), k)


def top_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region with the most revenue; ties by name."""
    return sales.top_region(_sales(spark, data_dir))


ADHOC_DEFAULT_SQL = """
SELECT region, COUNT(*) AS order_lines, SUM(price * quantity) AS total_revenue
FROM sales_orders GROUP BY region ORDER BY total_revenue DESC NULLS LAST, region
"""


def adhoc_sql(spark: SparkSession, data_dir: str, sql: str = ADHOC_DEFAULT_SQL) -> DataFrame:
    """Run ad-hoc SQL with ``sales_orders`` registered as a view."""
    _sales(spark, data_dir).createOrReplaceTempView("sales_orders")
    return adhoc.run_sql(spark, sql)
