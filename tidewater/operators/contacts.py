"""Contact CSV uploads: whole files, parsed in place without a shuffle.

An upload is one landed file: ``upload_id``, ``file_path``, ``arrived_at``
and ``content``. Its first line is a header and is skipped; LF or CRLF end
lines; blank lines are skipped; double quotes enclose fields with commas.
Columns are ``id BIGINT, name, email``; an empty field is NULL. An upload
with any id that is not an integer loads nothing.

Lines are split and parsed with higher-order functions on each upload's
row, so deciding whether a whole file loads needs no grouping or join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parsing import is_signed_long
from tidewater.functions.rows import select_where

CONTACT_FIELDS = "id STRING, name STRING, email STRING"
RECORDS = ("id long, name string, email string, upload_id long, "
           "version struct<arrived_at: timestamp, upload_id: long, line: int>")
CONTACT_COLUMNS = (("upload_id", "bigint"), ("id", "bigint"), ("name", "string"), ("email", "string"))


def data_lines(content: Column) -> Column:
    """Data lines of a CSV text: header and blank lines dropped."""
    lines = F.split(content, r"\r?\n")
    body = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    return F.filter(body, lambda line: F.trim(line) != F.lit(""))


def parsed_lines(content: Column) -> Column:
    """Array of (id, name, email) text structs, one per data line."""
    return F.transform(data_lines(content), lambda line: F.from_csv(line, CONTACT_FIELDS, {"escape": '"'}))


def _bad_id(row: Column) -> Column:
    return row["id"].isNotNull() & ~is_signed_long(row["id"])


def with_parsed(uploads: DataFrame) -> DataFrame:
    """Add ``rows`` (parsed data lines) and ``bad_lines`` (ids that are not integers).

    The content is parsed once, in a projection of its own; the count of
    bad lines reads the parsed rows.
    """
    parsed = uploads.select("*", parsed_lines(F.col("content")).alias("rows"))
    return parsed.withColumn("bad_lines", F.size(F.filter(F.col("rows"), _bad_id)).cast("bigint"))


def _contact_rows(rows: Column) -> list[Column]:
    return [F.col("upload_id"), rows["id"].cast("bigint").alias("id"), rows["name"].alias("name"),
            rows["email"].alias("email")]


def _explode_when(parsed: DataFrame, keep: Column) -> DataFrame:
    """One row per parsed line of the uploads where ``keep`` holds.

    Exploding an array that is NULL for the other uploads keeps the work to
    one parse per upload; a filter would be pushed below the parse and
    repeat it.
    """
    lines = parsed.select("upload_id", F.explode(F.when(keep, F.col("rows"))).alias("r"))
    return lines.select(*_contact_rows(F.col("r")))


def loaded_from(parsed: DataFrame) -> DataFrame:
    """One row per data line of the uploads that load, of uploads already passed through ``with_parsed``."""
    return _explode_when(parsed, F.col("bad_lines") == 0)


def loaded_contacts(uploads: DataFrame) -> DataFrame:
    """One row per data line of each upload that loads; repeated ids kept."""
    return loaded_from(with_parsed(uploads))


def failed_from(parsed: DataFrame) -> DataFrame:
    """``failed_uploads`` of uploads already passed through ``with_parsed``."""
    return select_where(parsed, F.col("bad_lines") > 0, [F.col("upload_id"), F.col("file_path"), F.col("bad_lines")])


def failed_uploads(uploads: DataFrame) -> DataFrame:
    """``upload_id, file_path, bad_lines`` of uploads with a non-integer id."""
    return failed_from(with_parsed(uploads))


def contacts_or_fail(uploads: DataFrame) -> DataFrame:
    """Contacts of the given uploads; the job fails if any id is not an integer.

    The check runs inside the same tasks that produce the rows, so a write
    of this DataFrame aborts and commits nothing when a bad row is found.
    """
    parsed = with_parsed(uploads)
    verdict = F.when(F.col("bad_lines") > 0, F.raise_error(F.concat(
        F.lit("contact upload "), F.col("upload_id").cast("string"),
        F.lit(" has a row whose id is not an integer")))).otherwise(F.lit(True))
    return _explode_when(parsed, verdict)


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """The current version of each path: its latest upload."""
    latest = uploads.groupBy("file_path").agg(
        F.max_by(F.struct("upload_id", "arrived_at", "content"), F.struct("arrived_at", "upload_id")).alias("u"))
    return latest.select("file_path", "u.upload_id", "u.arrived_at", "u.content")


def landed_file_inventory(uploads: DataFrame, prefix: str) -> DataFrame:
    """Data files under a prefix: current version's arrival time and size.

    Paths whose last segment starts with ``_`` or ``.`` and empty files are
    left out. The prefix test reaches the Parquet scan as a pushed filter,
    and only the byte length of each content is carried to the grouping.
    """
    under = uploads.where(F.col("file_path").startswith(prefix))
    name = F.element_at(F.split(F.col("file_path"), "/"), -1)
    visible = under.where(~(name.startswith("_") | name.startswith(".")))
    sized = visible.select("file_path", "arrived_at", "upload_id",
                           F.octet_length("content").cast("bigint").alias("size_bytes"))
    latest = sized.groupBy("file_path").agg(
        F.max_by(F.struct("arrived_at", "size_bytes"), F.struct("arrived_at", "upload_id")).alias("v"))
    return (latest.select("file_path", "v.arrived_at", "v.size_bytes")
            .where(F.col("size_bytes") > 0))


def shared_emails(directory: DataFrame) -> DataFrame:
    """Contacts whose email other ones have too: ``contact_id, name, email, contacts``.

    Emails compare, and are returned, in lower case and without outer white
    space. Null and blank ones match nothing.
    """
    email = F.regexp_replace(F.lower("email"), r"^\s+|\s+\z", "")
    known = directory.select("contact_id", "name", email.alias("email")).where("email != ''")
    shared = known.groupBy("email").agg(F.count("*").alias("contacts")).where("contacts > 1")
    return known.join(shared, "email").select("contact_id", "name", "email", "contacts")


def latest_records(parsed: DataFrame) -> DataFrame:
    """Per contact id its last line in the latest upload, of uploads that load; lines without an id are ignored.

    ``version`` tells records of one id apart: the later one is greater.
    """
    lines = parsed.select("upload_id", "arrived_at", F.posexplode(F.when(F.col("bad_lines") == 0, F.col("rows"))).alias("line", "r"))
    records = lines.where("r.id is not null").select(
        F.col("r.id").cast("bigint").alias("id"), "r.name", "r.email", "upload_id", F.struct("arrived_at", "upload_id", "line").alias("version"))
    return current_records(records)


def current_records(records: DataFrame) -> DataFrame:
    """The record of greatest ``version`` of each id."""
    latest = records.groupBy("id").agg(F.max_by(F.struct("name", "email", "upload_id", "version"), "version").alias("r"))
    return latest.select("id", "r.*")
