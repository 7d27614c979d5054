"""Made-up documents for the corpus tests, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d", "é ß 漢字 🙂", "x" * 50_000, "word " * 30_000, "line\n" * 50, "<|endoftext|>", "  "]


def sentence(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(words))


def documents(spark, texts, sources=("a", "b", "c", None)):
    rows = [(i, t, None, sources[i % len(sources)], None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def some_texts(n: int = 60, seed: int = 0) -> list:
    rng = random.Random(seed)
    return ODD_TEXTS + [sentence(rng, rng.randint(1, 300)) for _ in range(n)]


def with_clashes(df, *names):
    """``df`` with extra columns of these names."""
    from pyspark.sql import functions as F

    return df.withColumns({name: F.lit(7) for name in names})
