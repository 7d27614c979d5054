"""The addresses, numbers and names here are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tests.llm.rows import documents, some_texts, with_clashes
from tidewater.llm import privacy

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text):
    return [(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text or "") if valid(kind, m.group())]


def test_spans_equal_plain_patterns(spark):
    rng = random.Random(5)
    signs = ["1", "25", "0", "4111111111111111", "4012 8888 8888 1881", "-", " ", ".", "+", "(", "@", "a", "b.c", "%", "é", "\n", "🙂", "1.2.3.4", "x@y.z"]
    texts = some_texts(10) + ["".join(rng.choice(signs) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += ["1" * 10_000, "1." * 2_000, "+1((" * 5_000, "a@b" * 3_000, "1 " * 10_000]
    rows = documents(spark, texts).select("doc_id", privacy.personal_data(F.col("text")).alias("spans")).collect()
    for r in rows:
        assert [(s["kind"], s["start"], s["end"]) for s in r["spans"]] == plain_spans(texts[r["doc_id"]]), repr(texts[r["doc_id"]])[:80]


def test_card_numbers_between_other_digits(spark):
    rng = random.Random(6)
    signs = ["4111111111111111", "4012 8888 8888 1881", "0", "7", " ", "-", "  ", ".", "x"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(1, 6))) for _ in range(3000)]
    rows = documents(spark, texts).select("doc_id", privacy.personal_data(F.col("text")).alias("spans")).collect()
    assert {s["kind"] for r in rows for s in r["spans"]} == {"card"}
    for r in rows:
        assert [(s["kind"], s["start"], s["end"]) for s in r["spans"]] == plain_spans(texts[r["doc_id"]]), repr(texts[r["doc_id"]])


def test_only_texts_with_the_sign_of_a_kind_are_searched_for_it(spark, monkeypatch):
    monkeypatch.setitem(privacy.PATTERNS, "email", "mail")
    monkeypatch.setitem(privacy.PATTERNS, "phone", "12345678")
    docs = documents(spark, ["mail 12345678", "mail @ 12345678", "mail + 12345678", None, ""])
    rows = docs.select("doc_id", privacy.personal_data(F.col("text"))["kind"].alias("kinds")).collect()
    assert {r["doc_id"]: r["kinds"] for r in rows} == {0: [], 1: ["email"], 2: ["phone"], 3: [], 4: []}


def test_terms_that_reveal_an_entity_go_too(spark):
    texts = [f"note{i} Agent Zorro{i % 2} calls jo{i % 2}@x.org about thing{i}" for i in range(12)] + [None, "", "an Agent calls about plain text"]
    docs = with_clashes(documents(spark, texts), "doc", "base", "terms", "of")
    clean = privacy.sanitised(docs)
    assert clean.columns == docs.columns
    got = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert got == {i: f"note{i} Agent [TERM] calls [EMAIL] about thing{i}" if i < 12 else t for i, t in enumerate(texts)}
    assert privacy.sanitised(docs.limit(0)).count() == 0


def test_revealing_terms_go_far_from_the_entity_too(spark):
    far = " ".join(["plain words of no one"] * 10)
    texts = [f"note{i} Zorro calls jo@x.org about thing{i}" for i in range(4)] + [f"Zorro heads this. {far} jo@x.org wrote case{i}" for i in range(6)]
    texts += [f"{far} calls about wrote heads this case{i}" for i in range(30)]
    got = {r["doc_id"]: r["text"] for r in privacy.sanitised(documents(spark, texts)).collect()}
    assert got == {i: t.replace("Zorro", "[TERM]").replace("jo@x.org", "[EMAIL]") for i, t in enumerate(texts)}


def test_ordinary_words_next_to_an_address_in_most_documents_stay(spark):
    rng = random.Random(4)
    plain = ["and", "the", "were", "here", "they", "Write", "some", "note"]
    texts = [" ".join(rng.sample(plain, 6)) + f" about thing{i}" + ("." if i % 4 == 0 else ". Write to info@x.org") for i in range(40)]
    got = {r["doc_id"]: r["text"] for r in privacy.sanitised(documents(spark, texts)).collect()}
    assert got == {i: t.replace("info@x.org", "[EMAIL]") for i, t in enumerate(texts)}


def test_words_inside_an_address_do_not_count_as_terms(spark):
    texts = [f"note{i} support at support@x.org about thing{i}" for i in range(3)] + [f"case{i} support@x.org" for i in range(9)]
    texts += [f"plain support number{i}" for i in range(6)]
    got = {r["doc_id"]: r["text"] for r in privacy.sanitised(documents(spark, texts)).collect()}
    assert all(" support " in got[i] for i in [0, 1, 2, 12])


def test_copies_of_one_passage_reveal_nothing(spark):
    docs = documents(spark, ["Rare words around jo@x.org here"] * 20)
    assert {r["text"] for r in privacy.sanitised(docs).collect()} == {"Rare words around [EMAIL] here"}


def test_very_many_addresses_in_one_text(spark):
    addresses = [f"10.{i >> 16}.{i >> 8 & 255}.{i & 255}" for i in range(200_000)]
    log = "\n".join(f"{a} é" for a in addresses)
    row = documents(spark, [log]).select(F.col("text"), privacy.personal_data(F.col("text")).alias("spans"))
    clean = privacy.replaced(F.col("text"), F.col("spans"), lambda span: F.upper(span["kind"]))
    got = row.select(clean.alias("clean"), F.col("spans.start").alias("starts"), F.col("spans.value").alias("values")).first()
    assert got["values"] == addresses and got["clean"] == "\n".join(["IP é"] * len(addresses))
    assert got["starts"] == [m.start() for m in re.finditer(r"10\.\S+", log)]


def test_overlapping_spans_become_one(spark):
    spans = [("b", 2, 5), ("a", 0, 3), ("c", 4, 6), ("d", 6, 7), ("e", 9, 10)]
    row = spark.createDataFrame([("0123456789", spans)], "text string, spans array<struct<kind:string,start:int,end:int>>")
    assert row.select(privacy.replaced(F.col("text"), F.col("spans"), lambda span: F.upper(span["kind"]))).first()[0] == "AD78E"
