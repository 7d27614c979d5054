from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.rows import documents, sentence, some_texts, with_clashes
from tidewater.llm import quality

GOOD = "Plain words stand here one after the other, and no rule has a reason to reject any of them today."


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = defaultdict(list)
    for i in range(len(words) - 4):
        places[tuple(words[i:i + 5])].append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_brute_force(spark):
    rng = random.Random(4)
    texts = some_texts() + [sentence(rng, 80, 4) for _ in range(40)] + ["a b c d e a b c d e a", "$ # x\n$ # x\n\n", "a\x85b\xa0c\x1cd"]
    docs = with_clashes(documents(spark, texts), "kept", "n_words")
    rows = {r["doc_id"]: r for r in quality.quality_report(docs).collect()}
    for i, text in enumerate(texts):
        assert tuple(rows[i])[1:6] == counts(text), repr(text)[:80]
        n_words, repeated = rows[i]["n_words"], rows[i]["n_repeat_words"]
        assert rows[i]["base_failed"] == (n_words < 10 or 100 * repeated > 20 * n_words)
        assert not (rows[i]["base_failed"] and rows[i]["kept"])
    assert quality.quality_report(docs.limit(0)).count() == 0


def test_verdicts(spark):
    bad = [" ".join(w + "$$$" for w in GOOD.split()), GOOD.upper(), GOOD.replace(" ", "!! "), " | ".join(GOOD.split()),
           "\n".join([GOOD] * 9), " ".join(["1234"] * 3 + ["55 66 7 8 9 10 11 12"]), "too short", "", None]
    docs = documents(spark, [GOOD, *bad, GOOD])
    kept = quality.keep_good(with_clashes(docs, "passes"))
    assert [r["doc_id"] for r in kept.orderBy("doc_id").collect()] == [0, len(bad) + 1]
    assert kept.columns == [*docs.columns, "passes"]
    report = quality.quality_report(docs).where("kept").select("doc_id").orderBy("doc_id").collect()
    assert [r["doc_id"] for r in report] == [0, len(bad) + 1]


def test_a_short_line_said_twice_rejects_no_long_text(spark):
    long = " ".join(f"{w}{'abcdefgh'[i]}" for i in range(8) for w in GOOD.split())
    menu = "\n".join(f"{long.split()[i]}\nRead the whole story" for i in range(12))
    texts = [f"Chapter one.\n{long}\nChapter one.", menu]
    rows = documents(spark, texts).select(quality.rejections(F.col("text"))["repeated lines"]).collect()
    assert [r[0] for r in rows] == [False, True]
    assert [r["doc_id"] for r in quality.keep_good(documents(spark, texts)).collect()] == [0]


def test_rules_run_by_rejections_per_cost_and_stop_early(spark):
    rules = {"never": F.lit(False), "always": F.lit(True)}
    assert quality.cascade_order(spark.range(10), rules) == ["always", "never"]
    assert quality.cascade_order(spark.range(0), rules) == ["never", "always"]
    fails = F.raise_error(F.lit("was run")).cast("boolean")
    assert spark.range(3).select(quality.passes({"first": F.col("id") >= 0, "second": fails}, ["first", "second"])).distinct().collect() == [(False,)]


def test_scripts_without_spaces_are_not_rejected_for_long_words(spark):
    chinese, thai = "今天的天气很好我们一起去公园散步然后回家吃饭看书听音乐聊天休息吧好不好呢", "วันนี้อากาศดีมากเราไปเดินเล่นที่สวนสาธารณะด้วยกันแล้วกลับบ้าน"
    texts = ["。\n".join(f"{phrase[i:]}{phrase[:i]}" for i in range(20)) for phrase in (chinese, thai)]
    texts += [" ".join(f"{i}{'abcdefgh' * 5}" for i in range(20))]
    assert [r["doc_id"] for r in quality.keep_good(documents(spark, texts)).orderBy("doc_id").collect()] == [0, 1]
