from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.llm.rows import documents, sentence, some_texts, with_clashes
from tidewater.llm import duplicates


def classes(texts):
    """By comparing all pairs."""
    words = [tuple((t or "").split()) for t in texts]
    runs = [{w[i:i + 5] for i in range(len(w) - 4)} for w in words]
    of = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        alike = words[a] == words[b] and words[a] or len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]) > 0
        if alike and of[a] != of[b]:
            low, high = sorted((of[a], of[b]))
            of = [low if x == high else x for x in of]
    return of


def edited(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    base = sentence(rng, 200, 10**6)
    near = [edited(rng, base, rng.randint(0, 6)) for _ in range(60)]
    return some_texts(30) + near + [near[3]] * 20 + ["a b c d", "a  b\nc d", "one", "shared words " * 3 + sentence(rng, 40)]


@pytest.mark.parametrize("chunk", [500, 7])
def test_classes_equal_all_pairs(spark, texts, monkeypatch, chunk):
    monkeypatch.setattr(duplicates, "CHUNK_TEXTS", chunk)
    docs = with_clashes(documents(spark, texts), "node", "band", "cell", "root")
    got = {r["doc_id"]: r["class_id"] for r in duplicates.duplicate_classes(docs).collect()}
    assert [got[i] for i in range(len(texts))] == classes(texts)


def test_one_row_of_each_class_stays(spark, texts):
    docs = with_clashes(documents(spark, texts), "first")
    docs = docs.union(docs.limit(3)).union(docs.selectExpr("cast(null as long) doc_id", *docs.columns[1:]).limit(2))
    kept = duplicates.without_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(None) == 2 and sorted(i for i in ids if i is not None) == sorted(set(classes(texts)))
    assert duplicates.without_duplicates(docs.limit(0)).count() == 0


def test_long_chains_become_one_class(spark):
    links = [(i + 1, i) for i in range(40)] + [(101, 100)]
    random.Random(1).shuffle(links)
    found = dict(map(tuple, duplicates.connected(spark.createDataFrame(links, "node long, root long")).collect()))
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}


def test_registers_agree_as_often_as_texts_do():
    rng = random.Random(10)
    share = []
    for _ in range(300):
        text = sentence(rng, 120, 10**6)
        other = edited(rng, text, 3)
        of_text, runs, counts = duplicates.shingles([text.encode(), other.encode()])
        a, b = (set(runs[of_text == i].tolist()) for i in (0, 1))
        same = duplicates.registers(of_text, runs, counts.astype(float), 2)
        share.append((same[0] == same[1]).mean() - len(a & b) / len(a | b))
    assert abs(sum(share) / len(share)) < 0.03


def test_blocks_repeated_in_one_text_hide_no_pair():
    rng = random.Random(11)
    missed = 0
    for _ in range(500):
        text = sentence(rng, 204, 10**6)
        other = text + f" {sentence(rng, 40, 10**6)}" * 10
        a, b = duplicates.band_keys([text.encode(), other.encode()])
        missed += not set(a) & set(b)
    assert missed <= 2
