"""Customer records landed again and again: the current record, its history, and likely double entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE = ("full_name", "email", "age", "country")


def merged_profiles(records: DataFrame) -> DataFrame:
    """One record per ``customer_id``: each column's value from the latest record that has one.

    The latest record is that of the latest ``dw_insert_date``, then of the
    highest ``record_id``. Empty text is a value.
    """
    order = F.struct("dw_insert_date", "record_id")
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in records.columns if c != "customer_id"]
    return records.groupBy("customer_id").agg(*latest).select(*records.columns)


def profile_versions(records: DataFrame) -> DataFrame:
    """The versions of each customer with the period of each: ``customer_id, valid_from, valid_to`` and the state.

    A day's state is its record with the highest ``record_id``. Neighbouring days
    with the same state are one version, which is valid until the next begins.
    """
    days = (records.groupBy("customer_id", "dw_insert_date").agg(F.max_by(F.struct(*STATE), "record_id").alias("state"))
            .withColumnRenamed("dw_insert_date", "valid_from"))
    in_order = Window.partitionBy("customer_id").orderBy("valid_from")
    changes = days.withColumn("before", F.lag("state").over(in_order)).where(~F.col("before").eqNullSafe(F.col("state")))
    return changes.select("customer_id", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), "state.*")


def similar_names(records: DataFrame) -> DataFrame:
    """Pairs of customers of one country whose names differ by one edit at most: ``customer_a, customer_b, country, edits``.

    An edit inserts, removes or replaces one character. Names compare in lower
    case and without outer white space. Two such names become equal when each
    loses one character or none, so only names that share such a shortened form
    are compared. Each name has about as many forms as characters: names and
    forms travel as hashes, and the texts are compared once candidates are known.
    """
    current = (records.groupBy("customer_id").agg(F.max_by(F.struct("full_name", "country"), F.struct("dw_insert_date", "record_id")).alias("r"))
               .select("customer_id", "r.country", F.regexp_replace(F.lower("r.full_name"), r"^\s+|\s+\z", "").alias("name"))
               .where("name is not null and country is not null").withColumn("name_key", F.xxhash64("country", "name")))
    shorter = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(F.substr("name", F.lit(1), i - 1), F.substr("name", i + 1)))
    forms = F.array_distinct(F.concat(F.array("name"), F.when(F.length("name") > 0, shorter).otherwise(F.array())))
    indexed = (current.select("name_key", "country", "name").distinct().select("name_key", "country", F.explode(forms).alias("form"))
               .select("name_key", F.xxhash64("country", "form").alias("form_key")))
    sharing = indexed.select("name_key", F.collect_list("name_key").over(Window.partitionBy("form_key")).alias("others"))
    close = sharing.select("name_key", F.explode("others").alias("other_key")).where("name_key < other_key").distinct()
    repeated = current.groupBy("name_key").count().where("count > 1").select("name_key", F.col("name_key").alias("other_key"))
    edits = F.when(F.col("a.country") == F.col("b.country"), F.when(F.col("a.name") == F.col("b.name"), 0).otherwise(F.levenshtein("a.name", "b.name")))
    pairs = (close.union(repeated).alias("keys").join(current.alias("a"), F.expr("keys.name_key = a.name_key"))
             .join(current.alias("b"), F.expr("keys.other_key = b.name_key")).withColumn("edits", edits)
             .where("(keys.name_key < keys.other_key or a.customer_id < b.customer_id) and edits <= 1"))
    return pairs.select(F.least("a.customer_id", "b.customer_id").alias("customer_a"),
                        F.greatest("a.customer_id", "b.customer_id").alias("customer_b"), "a.country", "edits")
