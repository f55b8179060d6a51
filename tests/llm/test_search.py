"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from wattline.llm import search
from wattline.session import ship_library


def _terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _ranked(docs: list[tuple], items: dict, k: int) -> list[tuple]:
    counted = [(i, Counter(_terms(text))) for i, text in docs if i is not None]
    n = sum(1 for _, c in counted if c)
    total = sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for i, count in counted:
            m = 25 + 75 * sum(count.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * m))
                        for t in _terms(text) if t in count)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_ranking_equals_scoring_everything(spark, monkeypatch):
    ship_library(spark)
    choice = random.Random(11)
    words = ["the", "The", "of", "é1", "日本", *(f"w{i}" for i in range(60))]
    weights = [60, 9, 40, 5, 5, *(1 for _ in range(60))]
    texts = [" ".join(choice.choices(words, weights, k=choice.randint(1, 60))) for _ in range(300)]
    texts += [texts[0]] * 15 + [None, "", "?!", "the " * 30_000, "w1-W2_w3"]
    docs = [(i * 3, t) for i, t in enumerate(texts)] + [(None, "w1 w2")]
    items = {i: " ".join(choice.choices(words, k=choice.randint(1, 12))) for i in range(40)} | {50: None, 51: "unheard", 52: ""}
    table = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 as score", "2 as item")
    asked = spark.createDataFrame([*items.items(), (0, items[0]), (None, "w1")], "item_id bigint, text string")
    expected = _ranked(docs, items, 10)
    assert sorted(map(tuple, search.search(table.repartition(5), asked).collect())) == expected
    # Items in several blocks give the same ranking.
    monkeypatch.setattr(search, "BLOCK_ITEMS", 7)
    assert sorted(map(tuple, search.search(table, asked).collect())) == expected


def test_empty_tables_rank_nothing(spark):
    ship_library(spark)
    none = spark.createDataFrame([], "doc_id bigint, item_id bigint, text string")
    one = spark.createDataFrame([(1, 1, "a b")], "doc_id bigint, item_id bigint, text string")
    for docs, items in ((none, one), (one, none), (none, none)):
        assert search.search(docs, items).count() == 0
