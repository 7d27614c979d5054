"""Removing personal data, and the terms that give it away.

Email addresses, IP addresses, card and phone numbers are found by pattern.
Each found value is a protected entity. The corpus then shows which terms
near an entity may reveal it: with P(entity | term) estimated from the documents
that hold both, a term discloses log P(entity | term) - log P(entity) of the
entity's information. A term that stands near the entity in several different
contexts, discloses at least one bit of it and leaves less than one bit hidden is
generalised wherever it stands in the documents of that entity. Ordinary words
next to an address that most documents hold disclose nothing, so they stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.expressions import cut, let, parts, running
from tidewater.llm.tables import documents, saved

#: Possessive repeats keep long runs of one kind of character linear. An
#: address or a number starts at the start of its run, or where the match
#: before it ended. Numbers test for a digit first, which passes over most
#: characters at little cost.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}+",
    "card": r"(?=[0-9])(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What every match of a kind holds. Texts without it are not searched for the kind.
SIGNS = {"email": "@", "phone": "+"}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
TERM = r"[\p{L}\p{N}]{3,}"
#: Characters on either side of an entity in which terms count as near it.
NEAR = 100
#: Least P(entity | term) of a revealing term: one bit is left hidden.
DISCLOSURE = 0.5
#: Least log2 P(entity | term) - log2 P(entity) of a revealing term.
GAINED_BITS = 1
#: Different contexts in which a term must stand near the entity. Copies of one passage count once.
LEAST_CONTEXTS = 3

SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _luhn(number: Column) -> Column:
    digits = F.reverse(F.regexp_replace(number, "[^0-9]", ""))
    def add(total: Column, i: Column) -> Column:
        return let(F.substr(digits, i, F.lit(1)).cast("int"), lambda d: total + F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
    "card": _luhn,
    "phone": lambda value: F.length(F.regexp_replace(value, "[^0-9]", "")).between(8, 15),
}


def matches(text: Column, kind: str, pattern: Column) -> Column:
    """All matches of ``pattern`` with their places in code points, end exclusive.

    The text between the matches gives the places, so texts without a match
    are gone through once.
    """
    def located(between: Column) -> Column:
        def spans(values: Column) -> Column:
            reach = running(F.transform(values, lambda v, i: F.length(F.get(between, i)) + F.length(v)), lambda a, b: a + b)
            return let(reach, lambda r: F.transform(values, lambda v, i: F.struct(
                F.lit(kind).alias("kind"), (F.get(r, i) - F.length(v)).alias("start"), F.get(r, i).alias("end"), v.alias("value"))))
        return let(F.regexp_extract_all(text, pattern, F.lit(0)), spans)

    return let(F.split(text, pattern, -1), lambda x: F.when(F.size(x) > 1, located(x)).otherwise(F.array().cast(SPANS)))


def personal_data(text: Column) -> Column:
    """The spans of all kinds, in the order of the kinds and then by place."""
    known = F.coalesce(text, F.lit(""))

    def found(kind: str) -> Column:
        spans = F.filter(matches(known, kind, F.lit(PATTERNS[kind])), lambda span: VALID[kind](span["value"]))
        return F.when(known.contains(SIGNS[kind]), spans).otherwise(F.array().cast(SPANS)) if kind in SIGNS else spans

    return F.concat(*map(found, PATTERNS))


def joined_spans(spans: Column) -> Column:
    """The places that ``spans`` cover, in order: overlapping spans become one, of the kind of the first."""
    def join(by_place: Column) -> Column:
        def runs(reach: Column) -> Column:
            opens = F.filter(F.sequence(F.lit(0), F.size(by_place) - 1), lambda i: (i == 0) | (F.get(by_place, i)["start"] >= F.get(reach, i - 1)))
            return let(opens, lambda o: F.transform(o, lambda at, i: F.struct(
                F.get(by_place, at)["start"].alias("start"), F.get(reach, F.coalesce(F.get(o, i + 1), F.size(by_place)) - 1).alias("end"),
                F.get(by_place, at)["kind"].alias("kind"))))
        return let(running(F.transform(by_place, lambda s: s["end"]), F.greatest), runs)

    return let(F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"]))), join)


def replaced(text: Column, spans: Column, new: Callable[[Column], Column]) -> Column:
    """``text`` with ``new(span)`` in place of every span. Overlapping spans become one, of the kind of the first."""
    def replace(runs: Column, text_parts: Column) -> Column:
        def end_before(i: Column) -> Column:
            return F.coalesce(F.get(runs, i - 1)["end"], F.lit(0))
        pieces = F.transform(runs, lambda run, i: F.concat(cut(text_parts, end_before(i), run["start"]), new(run)))
        return F.array_join(F.concat(pieces, F.array(cut(text_parts, end_before(F.size(runs)), F.length(text)))), "")

    return F.when(F.size(spans) > 0, let(joined_spans(spans), lambda runs: let(parts(text), lambda p: replace(runs, p)))).otherwise(text)


def revealing_terms(docs: DataFrame) -> DataFrame:
    """Per document with personal data that terms reveal, these terms: ``doc_id, terms``.

    Terms near an entity are proposed. Whether they reveal it is counted over
    whole documents, without the words inside personal data.
    """
    text = F.col("text")

    def near(span: Column, text_parts: Column) -> Column:
        before = cut(text_parts, F.greatest(F.lit(0), span["start"] - NEAR), span["start"])
        after = cut(text_parts, span["end"], span["end"] + NEAR)
        before = F.when(span["start"] > NEAR, F.regexp_replace(before, r"^[\p{L}\p{N}]+", "")).otherwise(before)
        after = F.when(F.length(after) == NEAR, F.regexp_replace(after, r"[\p{L}\p{N}]+$", "")).otherwise(after)
        return F.array_distinct(F.regexp_extract_all(F.concat(before, F.lit(" "), after), F.lit(TERM), F.lit(0)))

    def keys(spans: Column) -> Column:
        terms = F.regexp_extract_all(replaced(text, spans, lambda span: F.lit(" ")), F.lit(TERM), F.lit(0))
        return F.array_distinct(F.transform(terms, lambda t: F.xxhash64(t)))

    def marked(spans: Column) -> Column:
        found = let(parts(text), lambda p: F.transform(spans, lambda s: F.struct(
            s["kind"].alias("kind"), s["value"].alias("value"), near(s, p).alias("terms"))))
        return F.when(F.size(spans) > 0, F.array(F.struct(found.alias("found"), keys(spans).alias("keys"))))

    holders = saved(docs.withColumn("row", F.monotonically_increasing_id())
                    .select("row", "doc_id", F.explode(let(personal_data(text), marked)).alias("of")).select("row", "doc_id", "of.*"), "entities")
    entities = holders.select("row", F.explode("found").alias("found")).select("row", "found.*")
    held = entities.select("row", "kind", "value").distinct()
    near_terms = (entities.select("kind", "value", F.xxhash64("terms").alias("context"), F.explode("terms").alias("term"))
                  .groupBy("kind", "value", "term").agg(F.count_distinct("context").alias("contexts"))
                  .where(F.col("contexts") >= LEAST_CONTEXTS).withColumn("key", F.xxhash64("term")))
    n_docs = docs.count()
    frequency = docs.select(F.explode(let(personal_data(text), keys)).alias("key")).groupBy("key").agg(F.count("*").alias("alone"))
    # Documents that must hold both: a term in more than twice as many documents as the entity can't reveal it.
    needed = F.greatest(DISCLOSURE * F.col("alone"), 2**GAINED_BITS * F.col("holders") / n_docs * F.col("alone"))
    proposed = (near_terms.join(frequency, "key").join(held.groupBy("kind", "value").agg(F.count("*").alias("holders")), ["kind", "value"])
                .withColumn("needed", needed).where("least(holders, alone) >= needed").select("key", "kind", "value", "term", "needed"))
    together = saved(holders.select("row", "doc_id", F.explode("keys").alias("key")).join(proposed, "key")
                     .join(held, ["row", "kind", "value"]).select("doc_id", "kind", "value", "term", "needed"), "terms-with-entities")
    revealing = (together.groupBy("kind", "value", "term", "needed").agg(F.count("*").alias("both"))
                 .where("both >= needed").select("kind", "value", "term"))
    return (together.join(revealing, ["kind", "value", "term"])
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("term")).alias("terms")))


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` as a struct ``doc``, with its ``base`` spans and those of revealing ``terms``.

    A null text has no spans. Rows with one ``doc_id`` share their terms; a
    null ``doc_id`` has none. Terms inside personal data are left out.
    """
    terms = saved(revealing_terms(docs.select("doc_id", "text")), "revealing-terms").withColumnRenamed("doc_id", "of")
    found = (docs.select(F.struct("*").alias("doc"), personal_data(F.col("text")).alias("base"))
             .join(terms, F.col("doc.doc_id") == F.col("of"), "left"))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    blanked = replaced(F.col("doc.text"), F.col("base"), lambda span: F.repeat(F.lit(" "), span["end"] - span["start"]))
    free = let(blanked, lambda text: matches(text, "term", pattern))
    return found.select("doc", "base", F.when(F.col("terms").isNotNull(), free).otherwise(F.array().cast(SPANS)).alias("terms"))


def sanitised(docs: DataFrame) -> DataFrame:
    """The rows and columns of ``docs``, with every span in ``text`` replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans become one, named for the first. Other text stays as it is.
    """
    cleaned = replaced(F.col("doc.text"), F.concat("base", "terms"), lambda span: F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
    return with_spans(docs).select(F.col("doc").withField("text", cleaned).alias("doc")).select("doc.*")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document: counts by kind, and all spans as ``kind:start:end``.

    ``base_sha256`` is a digest of the spans found by pattern alone, and
    ``n_terms`` counts the revealing terms.
    """
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return with_spans(documents(spark, data_dir)).select(
        "doc.doc_id", *map(count, PATTERNS), F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.concat("base", "terms")).alias("spans"), F.size("terms").cast("long").alias("n_terms"))
