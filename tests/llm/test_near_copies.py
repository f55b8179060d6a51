"""Near copies against a comparison of all pairs, and parts of the vector and leak searches."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wattline.llm import leaks, near_copies, neighbours
from wattline.session import ship_library


def _components(rows: list[tuple]) -> dict:
    """Least linked id per row, by comparing every pair of shingle sets."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    least = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= 75 * len(x | y) and least[a] != least[b]:
                    least[a] = least[b] = min(least[a], least[b])
                    changed = True
    return {i: (len(s), c) for (i, _), s, c in zip(rows, sets, least, strict=True)}


def test_near_copies_equal_all_pairs(spark):
    ship_library(spark)
    choice = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = choice.choices(vocabulary, k=40)
    texts = [None, "", " \n", "One", "one", "one two", "a b c d", "A b c d e", "a b c d e f"]
    for _ in range(12):
        base = choice.choices(vocabulary, k=choice.randint(8, 150))
        for _ in range(6):
            words = base[:]
            for _ in range(choice.randint(0, 3)):
                words[choice.randrange(len(words))] = "edit"
            texts.append(" ".join(words))
    texts += [" ".join(passage + choice.choices(vocabulary, k=choice.randint(0, 20))) for _ in range(60)]
    rows = [(i + 10, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, component_id int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs).collect()}
    assert found == _components(rows)


def test_sketch_words_bound_the_difference():
    random_ = np.random.default_rng(2)
    shared = random_.integers(0, 2**63, 300).astype(np.uint64)
    a, b = np.append(shared, np.uint64(5)), np.append(shared[20:], np.uint64(7))
    none = np.zeros(0, np.uint64)
    own, other = (set(near_copies.sketch_words(x, 1024, 10**6, none)[0].tolist()) for x in (np.sort(a), np.sort(b)))
    assert len(own - other) <= 22 and len(other - own) <= 22


def test_an_id_on_two_texts_keeps_the_links_of_both(spark):
    ship_library(spark)
    one, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "pq")
    docs = spark.createDataFrame([(5, one), (5, other), (7, other + " end"), (9, one + " end")], "doc_id bigint, text string")
    assert {(r.doc_id, r.component_id) for r in near_copies.near_copies(docs).collect()} == {(5, 5), (7, 5), (9, 5)}


def test_documents_with_crowded_words_keep_their_links(spark):
    """Many documents share a passage, and some of them are near copies of each other besides."""
    ship_library(spark)
    choice = random.Random(3)
    passage = [f"p{i}" for i in range(60)]
    rows = []
    for i in range(120):
        own = [f"d{i}x{k}" for k in range(choice.choice([4, 12, 60, 300]))]
        rows.append((2 * i, " ".join(own + passage)))
        if i % 3 == 0:
            rows.append((2 * i + 1, " ".join([*own[:-2], "changed", *passage])))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs).collect()}
    assert found == _components(rows)


def test_empty_table_has_no_copies(spark):
    ship_library(spark)
    assert near_copies.near_copies(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_edited_items_are_found_and_located():
    choice = random.Random(1)
    items = [[f"w{choice.randrange(500)}" for _ in range(choice.randint(15, 60))] for _ in range(50)]
    held = leaks.Items.of(list(range(50)), pa.array([" ".join(i) for i in items]))
    texts, hits = [], 0
    for i, item in enumerate(items):
        words = item[:]
        for _ in range(len(words) // 10):
            words[choice.randrange(len(words))] = "changed"
        texts.append("É " + " ".join(f"x{choice.randrange(500)}" for _ in range(i)) + " " + ", ".join(words).upper() + " tail")
    for i, found in enumerate(leaks.find_leaks(held, pa.array([*texts, None, ""]), 0.2)[:50]):
        mine = [f for f in found if f["item_id"] == i]
        hits += len(mine)
        assert len(found) == len(mine)
        for f in mine:
            span = texts[i][f["first_char"]:f["last_char"]].lower().split(", ")
            assert abs(len(span) - len(items[i])) <= f["edits"]
    assert hits >= 45


def test_short_items_with_a_fifth_of_their_words_edited_are_all_found():
    choice = random.Random(3)
    vocabulary = [f"w{i}" for i in range(5000)]
    items = [choice.choices(vocabulary, k=choice.randint(15, 20)) for _ in range(300)]
    texts = []
    for item in items:
        words = item[:]
        for place in sorted(choice.sample(range(len(words)), len(words) // 5), reverse=True):
            words[place:place + 1] = choice.choice([[], ["changed"], [words[place], "added"]])
        texts.append(" ".join(choice.choices(vocabulary, k=choice.randint(0, 20)) + words + ["tail"] * 9))
    held = leaks.Items.of(list(range(300)), pa.array([" ".join(i) for i in items]))
    found = leaks.find_leaks(held, pa.array(texts), 0.2)
    assert [[f["item_id"] for f in text_leaks] for text_leaks in found] == [[i] for i in range(300)]


def test_items_of_few_words_or_without_spaces_are_found():
    items = ["Who wrote Hamlet?", "Name the largest planet there is", "法国的首都是哪座城市？", "日本で一番高い山は", "𠮷野", "...", "Xylem"]
    texts = ["Quiz: who wrote hamlet", "who wrote it", "Please name the biggest planet there is.", "问题：法国的首都是哪个城市？巴黎。",
             "では、日本で一番高い山は何ですか", "牛丼の𠮷野家", "... xylems", "(XYLEM)"]
    found = leaks.find_leaks(leaks.Items.of(list(range(7)), pa.array(items)), pa.array(texts), 0.2)
    spans = [[(f["item_id"], f["edits"], text[f["first_char"]:f["last_char"]]) for f in fs] for text, fs in zip(texts, found, strict=True)]
    assert spans == [[(0, 0, "who wrote hamlet")], [], [(1, 1, "name the biggest planet there is")],
                     [(2, 1, "法国的首都是哪个城市？")], [(3, 0, "日本で一番高い山は")], [(4, 0, "𠮷野")], [], [(6, 0, "XYLEM")]]


def test_edit_distance_to_any_part():
    masks = leaks._masks([1, 2, 3, 4])
    assert leaks.best_match(masks, 4, [9, 1, 2, 3, 4, 9]) == (0, 5)
    assert leaks.best_match(masks, 4, [1, 3, 4]) == (1, 3)
    assert leaks.best_match(masks, 4, [7, 7]) == (4, 0)


def test_nearest_vectors_with_odd_rows(spark):
    ship_library(spark)
    random_ = np.random.default_rng(6)
    vectors = random_.normal(size=(400, 8)) * random_.uniform(0.5, 3, (400, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist()) for i in range(40)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [1.0, None] * 4), (2004, [1.0]), (None, [1.0] * 8), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest(table, F.col("id") % 20 == 0, neighbours=10).collect()
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    hits = []
    for query in ids[ids % 20 == 0]:
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        scores = matrix @ matrix[ids == query][0]
        scores[ids == query] = -np.inf
        true = ids[np.lexsort((ids, -scores.round(9)))][:10]
        assert [r for r, _, _ in mine] == list(range(1, 11))
        hits.append(len(set(true) & {v for _, v, _ in mine}) / 10)
    assert np.mean(hits) >= 0.9
    assert neighbours.nearest(table.limit(0), F.col("id") % 20 == 0).count() == 0
