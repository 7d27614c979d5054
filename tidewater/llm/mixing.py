"""Mixing sources to target weights.

The words of each source form one line, cut into blocks of fixed length, which
is shorter for a source of few words so that its target can be met. Each source gets as many slots of the mix as its target holds blocks. Every slot
draws its output shard, so that the sources' counts in a shard are
multinomial while each source's total meets its target. A slot's number is
mapped to a block by a pseudorandom permutation of the source's block
numbers, one per pass over the source: no block is taken again before all of
them are taken. Blocks and slots then meet in a join on the block number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.expressions import WORD
from tidewater.llm.tables import documents, saved


BLOCK_WORDS = 64
SHARD_WORDS = 1_000_000
#: A source whose target is below this many blocks has shorter ones.
LEAST_SLOTS = 40
#: A source is taken this many times at most.
MOST_PASSES = 3
#: Documents whose places are added up in one window, and slots made from one row.
BUCKET_DOCUMENTS = 2_000
CHUNK_SLOTS = 20_000
#: Rounds of the permutation.
ROUNDS = 16


def permuted(number: Column, size: Column, key: Column) -> Column:
    """``number`` below ``size`` under a keyed permutation of all numbers below ``size``.

    Each round pairs every number with its mirror image around a keyed point
    and swaps the two or not, as a hash of the pair decides.
    """
    def swap_or_not(at: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, turn), size) - at, size)
        swap = F.pmod(F.xxhash64(key, turn, F.greatest(at, other)), F.lit(2)) == 1
        return F.when(swap, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), number.cast("long"), swap_or_not)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: ``source_key, source_size, target, n_docs``.

    Sources weigh 1, 2, 3 in turn by name, null last, and share the words of
    all. No target exceeds three times its source; what is over goes to the
    others by weight. That is one common level of words per unit of weight,
    found by going through the sources in the order in which they fill up.
    """
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    by_name = Window.orderBy(F.col("source_key") == "", "source_key")
    weighed = totals.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    most = MOST_PASSES * F.col("source_size")
    filling = Window.orderBy(most / F.col("weight"), "source_key")
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    levels = weighed.withColumn("level", level)
    reached = F.max(F.when(most / F.col("weight") >= F.col("level"), F.col("level"))).over(everything)
    return (levels.withColumn("reached", reached)
            .select("source_key", "source_size", F.least(most.cast("double"), F.col("reached") * F.col("weight")).alias("target"), "n_docs"))


def with_block_length(targets: DataFrame, block_words: int) -> DataFrame:
    """``targets`` with the words of a block in each source, ``block_words`` at most."""
    fitting = F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(F.col("target") / LEAST_SLOTS)))
    return targets.withColumn("block_words", fitting.cast("long"))


def source_lines(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``sizes`` with each document's place ``start`` on its source's line of words.

    Places are added up within buckets of documents, then over the buckets.
    """
    buckets = F.ceil(F.col("n_docs") / BUCKET_DOCUMENTS)
    dealt = (sizes.join(targets, "source_key").withColumn("bucket", F.pmod(F.xxhash64("row"), buckets)))
    ahead = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = (dealt.groupBy("source_key", "bucket").agg(F.sum("size").alias("bucket_size"))
             .select("source_key", "bucket", F.coalesce(F.sum("bucket_size").over(ahead), F.lit(0)).alias("base")))
    within = Window.partitionBy("source_key", "bucket").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    return (dealt.withColumn("reach", F.sum("size").over(within)).join(bases, ["source_key", "bucket"])
            .withColumn("start", F.col("base") + F.col("reach") - F.col("size"))
            .drop("bucket", "base", "reach", "n_docs"))


def draw_slots(targets: DataFrame, seed: int = 0) -> DataFrame:
    """The mix: ``source_key, pass, block, shard``, one row per slot."""
    blocks = F.ceil(F.col("source_size") / F.col("block_words"))
    slots = F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long")
    shards = F.greatest(F.lit(1), F.ceil(F.sum("source_size").over(Window.partitionBy()) / SHARD_WORDS))
    planned = (targets.withColumn("shards", shards).where("source_size > 0").withColumn("blocks", blocks)
               .withColumn("slots", slots).where("slots > 0"))
    chunks = planned.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(CHUNK_SLOTS).cast("long"))))
    last = F.least(F.col("first") + CHUNK_SLOTS, F.col("slots")) - 1
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = (chunks.repartition(tasks, "source_key", "first").withColumn("slot", F.explode(F.sequence("first", last)))
             .withColumn("pass", F.floor(F.col("slot") / F.col("blocks"))))
    key = F.xxhash64(F.lit(seed), "source_key", "pass")
    return drawn.select("source_key", "pass", permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), key).alias("block"),
                        F.pmod(F.xxhash64(F.lit(seed), "source_key", "slot"), "shards").alias("shard"))


def _sizes(docs: DataFrame, *more: str) -> DataFrame:
    return docs.select(*more, F.col("doc_id"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def _blocks_of_documents(lines: DataFrame) -> DataFrame:
    """One row for each block that a document has words in, with their number."""
    end, block_words = F.col("start") + F.col("size"), F.col("block_words")
    spans = lines.withColumn("block", F.explode(F.when(F.col("size") > 0, F.sequence(
        F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words)))))
    return (spans.withColumn("from", F.greatest(F.col("start"), F.col("block") * block_words) - F.col("start"))
            .withColumn("to", F.least(end, (F.col("block") + 1) * block_words) - F.col("start")))


def words_taken(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What the mix takes of every document: ``doc_id, size, source_size, target, taken``.

    Reads ``doc_id, text, source``. A null or empty text has no words, and
    nothing is taken from it. Repeated rows are documents of their own. A run
    over the same files gives the same mix.
    """
    sizes = saved(_sizes(docs).withColumn("row", F.monotonically_increasing_id()), "mix-sizes")
    targets = saved(with_block_length(source_targets(sizes), block_words), "mix-targets")
    lines = source_lines(sizes, targets)
    # The slots come from a few rows, so Spark takes them for a small table: rule out a broadcast.
    times = draw_slots(targets).groupBy("source_key", "block").agg(F.count("*").alias("times")).hint("merge")
    taken = (_blocks_of_documents(lines).join(times, ["source_key", "block"])
             .groupBy("row").agg(F.sum((F.col("to") - F.col("from")) * F.col("times")).alias("taken")))
    return (sizes.join(taken, "row", "left").join(targets, "source_key")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken")))


def mix_by_shard(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as ``shard`` and ``doc``, a struct of all columns of ``docs``.

    Each pass over a source gives a document once at most, with the words of
    the blocks that the pass took, in their order and with the white space
    after them. A document taken whole keeps its text as it is. It goes to the
    shard of its first block, so that no document is torn apart by shards.
    """
    kept = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "mix-documents")
    sizes = saved(_sizes(kept.select("row", "doc.doc_id", "doc.source", "doc.text"), "row"), "mix-sizes")
    targets = saved(with_block_length(source_targets(sizes), block_words), "mix-targets")
    lines = source_lines(sizes, targets)
    parts = (_blocks_of_documents(lines).join(draw_slots(targets).hint("merge"), ["source_key", "block"])
             .groupBy("row", "pass", "size").agg(F.sum(F.col("to") - F.col("from")).alias("taken"),
                                                 F.min_by("shard", "from").alias("shard"),
                                                 F.sort_array(F.collect_list(F.struct("from", "to"))).alias("parts")))
    words = F.regexp_extract_all("doc.text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.transform(F.array(words), lambda w: F.array_join(F.flatten(F.transform(
        "parts", lambda p: F.slice(w, p["from"].cast("int") + 1, (p["to"] - p["from"]).cast("int")))), ""))[0]
    text = F.when(F.col("taken") == F.col("size"), F.col("doc.text")).otherwise(cut)
    return kept.join(parts, "row").select("shard", F.col("doc").withField("text", text).alias("doc"))


def mixed_documents(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as rows like those of ``docs``, laid out by shard.

    The rows of a shard stand in one partition, so each file that is written
    from them holds the sources in about their weights.
    """
    return mix_by_shard(docs, block_words).repartition("shard").select("doc.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all documents to the sources' weights takes of each."""
    return words_taken(documents(spark, data_dir))
