"""Rule-based quality filtering as a short-circuit cascade.

Every rule is a column expression that says whether it rejects a text. On a
small sample, each rule's running time and its share of rejected texts are
measured. The rules then run in the order of rejections per second, and the
first that rejects a document ends its checks. The order decides the cost
alone: a document is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.expressions import SPACE, WORD, let, words
from tidewater.llm.tables import documents

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
#: Letters of scripts that put no space between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}\u3000-\u303F\uFF00-\uFF20]+"
FEWEST_WORDS = 10
MOST_REPEATED = 0.2
SAMPLE_DOCUMENTS = 1000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_characters(text: Column) -> Column:
    return F.coalesce(F.length(F.regexp_replace(text, SPACE + "+", "")), F.lit(0)).cast("long")


def symbol_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"[{SYMBOLS}]")), F.lit(0)).cast("long")


def _lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(WORD))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line."""
    return let(_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def duplicate_line_share(text: Column) -> Column:
    """The share of the lines' characters that stands in lines equal to an earlier one."""
    def share(lines: Column) -> Column:
        different = F.array_distinct(lines)
        return F.when(F.size(different) < F.size(lines), 1 - F.length(F.array_join(different, "")) / F.length(F.array_join(lines, ""))).otherwise(0.0)

    return let(_lines(text), share)


def repeated_words(text: Column) -> Column:
    """Words in windows of five words that stand twice or more in the text, the first one included.

    Windows are compared by a 64-bit hash. Only texts in which one repeats
    are looked at closer: the hashes are sorted with their places, equal
    neighbours are repeats, and overlapping windows count their words once.
    """
    def windows(w: Column) -> Column:
        hashes = F.transform(w, lambda x: F.xxhash64(x))
        starts = F.when(F.size(w) >= WINDOW_WORDS, F.sequence(F.lit(1), F.size(w) - WINDOW_WORDS + 1)).otherwise(F.array().cast("array<int>"))
        return let(hashes, lambda h: F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, WINDOW_WORDS))))

    def covered(grams: Column) -> Column:
        by_hash = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("hash"), i.alias("at"))))
        repeats = let(by_hash, lambda s: F.filter(s, lambda x, i: (
            (x["hash"] == F.get(s, i - 1)["hash"]) | (x["hash"] == F.get(s, i + 1)["hash"]))))
        starts = F.sort_array(F.transform(repeats, lambda x: x["at"]))
        nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(starts, nothing, lambda done, at: F.struct(
            (done["words"] + WINDOW_WORDS - F.greatest(F.lit(0), done["end"] - at)).alias("words"),
            (at + WINDOW_WORDS).alias("end")), lambda done: done["words"])

    return let(windows(words(text)), lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), covered(g)).otherwise(0)).cast("long")


def rejections(text: Column) -> dict[str, Column]:
    """The rules: each is true for a text that it rejects, and never null.

    They look for text with symbols strewn in, tables and menus, shouting,
    lines said again and again, and strings that are no words; letters of
    scripts without spaces make no word too long. A share is
    taken of the text's words or characters, so rules apply to any length.
    """
    n_words = word_count(text)
    text = F.coalesce(text, F.lit(""))
    spaced = F.regexp_replace(text, UNSPACED, "")
    long_words = F.when(word_characters(text) > 30 * n_words, word_characters(spaced) > 30 * n_words).otherwise(False)
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    return {
        "symbols": symbol_count(text) > 0.1 * n_words,
        "shouting": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) > 0.4 * letters,
        "exclamations": F.regexp_count(text, F.lit(r"!")) > 0.2 * n_words,
        "repeated lines": duplicate_line_share(text) > 0.3,
        "word length": long_words,
        "no letters": letters < n_words,
    }


def base_rejections(n_words: Column, n_repeat_words: Column) -> dict[str, Column]:
    """The two rules on counts: too short, or too much of it said twice."""
    return {"short": n_words < FEWEST_WORDS, "repeated passages": 100 * n_repeat_words > 100 * MOST_REPEATED * n_words}


def cascade_order(sample: DataFrame, rules: Mapping[str, Column]) -> list[str]:
    """The names of ``rules``, most rejections per second first.

    ``sample`` has the columns that the rules read. On an empty one, the
    order stays as given.
    """
    sample = sample.persist()
    try:
        rows = sample.count()
        worth = {}
        for name, rejects in rules.items():
            began = time.perf_counter()
            rejected = sample.where(rejects).count()
            worth[name] = (rejected + 0.5) / (rows + 1) / (time.perf_counter() - began)
        return sorted(rules, key=worth.get, reverse=True) if rows else list(rules)
    finally:
        sample.unpersist()


def passes(rules: Mapping[str, Column], order: list[str]) -> Column:
    """True if no rule rejects; a rule runs only if those before it don't reject."""
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(rules[name], False).otherwise(verdict)
    return verdict


def _sample(docs: DataFrame) -> DataFrame:
    """Some texts, taken from as few files as hold them."""
    return docs.sparkSession.createDataFrame(docs.select(F.col("text").cast("string")).take(SAMPLE_DOCUMENTS), "text string")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns.

    Reads ``text``. Null, empty and very short texts are rejected. Repeated
    rows share one verdict.
    """
    text = F.col("text")
    rules = rejections(text) | base_rejections(word_count(text), repeated_words(text))
    return docs.where(passes(rules, cascade_order(_sample(docs), rules)))


def quality_report(docs: DataFrame) -> DataFrame:
    """Every document's counts and verdict, whether kept or not.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept``. A null text has no words.
    """
    text = F.col("text")
    rules = rejections(text)
    verdict = passes(rules, cascade_order(_sample(docs), rules))
    counted = docs.select(
        "doc_id", word_count(text).alias("n_words"), word_characters(text).alias("word_chars"),
        symbol_count(text).alias("n_symbols"), duplicate_lines(text).alias("n_dup_lines"),
        repeated_words(text).alias("n_repeat_words"), verdict.alias("passes"))
    short, repeated = base_rejections(F.col("n_words"), F.col("n_repeat_words")).values()
    return (counted.withColumn("base_failed", short | repeated)
            .withColumn("kept", ~F.col("base_failed") & F.col("passes")).drop("passes"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report over all documents."""
    return quality_report(documents(spark, data_dir))
