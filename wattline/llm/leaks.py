"""Benchmark passages in documents, found through edits with no leak missed.

An item in which k words may be edited is cut into k + 1 pieces. Each edit touches one piece at
most, so wherever the item stands, at least one piece stands word for word. Every run of words
of a document is looked up among the pieces, and whatever shares one is settled by the exact
edit distance between the item and the words around the piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.words import PUNCTUATION, hashed_words

# Longer pieces are looked up by their first words.
LOOKUP_WORDS = 8
# Items that tasks hold at once, some tens of MB; larger benchmarks take several passes.
BLOCK_ITEMS = 50_000
LEAKS = "array<struct<item_id:bigint,edits:int,item_words:int,first_char:int,last_char:int>>"


def run_keys(words: np.ndarray, longest: int) -> np.ndarray:
    """Keys of the runs of 1 to ``longest`` words that begin at each word, by length and word."""
    keys = np.zeros((longest + 1, len(words)), np.uint64)
    padded = np.append(words, np.zeros(longest, np.uint64))
    for size in range(longest):
        keys[size + 1] = keys[size] * np.uint64(0x9FB21C651E98DF25) + padded[size:size + len(words)]
    return keys[1:]


def best_match(masks: dict[int, int], size: int, text: list[int]) -> tuple[int, int]:
    """The least edit distance between a pattern and any part of a text, and where that part ends.

    ``masks`` has a bit for each place of each word in the pattern, of ``size`` words.
    """
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, distance = full, 0, size
    best, end = size, 0
    for i, word in enumerate(text):
        equal = masks.get(word, 0)
        straight = equal | down
        equal |= (((equal & up) + up) ^ up)
        rise, fall = down | ~(equal | up) & full, up & equal
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(straight | rise) & full, rise & straight
        if distance < best:
            best, end = distance, i + 1
            if not best:
                break
    return best, end


def _masks(words: list[int]) -> dict[int, int]:
    masks: dict[int, int] = {}
    for i, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << i
    return masks


@dataclass
class Items:
    """A block of benchmark items with the sorted keys of their pieces."""
    ids: list[int]
    words: list[list[int]]
    keys: np.ndarray = field(repr=False)
    owners: np.ndarray = field(repr=False)
    shifts: np.ndarray = field(repr=False)
    sizes: list[int]

    @staticmethod
    def of(ids: list[int], texts: pa.Array, max_edits: float = 0.2) -> Items:
        """Cuts the items for finding them with up to ``max_edits`` of their words edited."""
        words = [[]] * len(ids)
        for block in hashed_words(texts, breaks=PUNCTUATION, split_unspaced=True):
            for i, (a, b) in enumerate(zip(block.splits, block.splits[1:], strict=False)):
                words[block.first + i] = block.hashes[a:b].tolist()
        sought = [i for i, w in enumerate(words) if w]
        lengths = np.array([len(words[i]) for i in sought], np.int64)
        pieces = np.array([int(max_edits * len(words[i])) + 1 for i in sought], np.int64)
        owners = np.repeat(np.arange(len(sought)), pieces)
        number = np.arange(len(owners)) - (np.cumsum(pieces) - pieces)[owners]
        shifts = lengths[owners] * number // pieces[owners]
        sizes = np.minimum(lengths[owners] * (number + 1) // pieces[owners] - shifts, LOOKUP_WORDS)
        flat = np.array([w for i in sought for w in words[i]], np.uint64)
        keys = run_keys(flat, LOOKUP_WORDS)[sizes - 1, (np.cumsum(lengths) - lengths)[owners] + shifts]
        order = np.argsort(keys, kind="stable")
        return Items([ids[i] for i in sought], [words[i] for i in sought], keys[order], owners[order], shifts[order],
                     np.unique(sizes).tolist())


def _regions(places: Iterator[int], size: int, edits: int, first: int, last: int) -> list[list[int]]:
    """Where an item of ``size`` words can stand that seems to begin at one of the sorted places."""
    regions: list[list[int]] = []
    for place in places:
        begin, end = max(first, place - edits), min(last, place + size + edits)
        if regions and begin <= regions[-1][1]:
            regions[-1][1] = end
        else:
            regions.append([begin, end])
    return regions


def find_leaks(items: Items, texts: pa.Array, max_edits: float) -> list[list[dict]]:
    """The items that each text contains, each at its best match.

    None is missed if ``max_edits`` is at most what the items were cut for.
    """
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    if not items.ids:
        return found
    maybe = np.zeros(1 << 22, bool)
    low = np.uint64(len(maybe) - 1)
    maybe[items.keys & low] = True
    masks = {}
    for block in hashed_words(texts, breaks=PUNCTUATION, split_unspaced=True):
        counts = np.diff(block.splits)
        text = np.repeat(np.arange(len(counts)), counts)
        left = block.splits[text + 1] - np.arange(len(text))
        keys = run_keys(block.hashes, items.sizes[-1])
        spots = set()
        for size in items.sizes:
            start = np.flatnonzero(maybe[keys[size - 1] & low] & (left >= size))
            hit = keys[size - 1, start]
            first, last = np.searchsorted(items.keys, hit), np.searchsorted(items.keys, hit, "right")
            spread = np.repeat(np.arange(len(hit)), last - first)
            at = first[spread] + np.arange(len(spread)) - (np.cumsum(last - first) - (last - first))[spread]
            places = start[spread] - items.shifts[at]
            spots.update(zip(text[start[spread]].tolist(), items.owners[at].tolist(), places.tolist(), strict=True))
        best: dict[tuple[int, int], tuple] = {}
        for (row, item), group in groupby(sorted(spots), key=lambda spot: spot[:2]):
            words = items.words[item]
            allowed = int(max_edits * len(words))
            if item not in masks:
                masks[item] = _masks(words), _masks(words[::-1])
            for begin, end in _regions((place for _, _, place in group), len(words), allowed,
                                       int(block.splits[row]), int(block.splits[row + 1])):
                region = block.hashes[begin:end].tolist()
                edits, stop = best_match(masks[item][0], len(words), region)
                if edits < best.get((row, item), (allowed + 1,))[0]:
                    _, length = best_match(masks[item][1], len(words), region[max(0, stop - len(words) - edits):stop][::-1])
                    best[row, item] = edits, begin + stop - length, begin + stop
        text_starts = {}
        for (row, item), (edits, begin, end) in best.items():
            # Text offsets in bytes become offsets in characters.
            if row not in text_starts:
                text_starts[row] = block.text_starts[row]
            head = block.data[text_starts[row]:block.starts[begin]]
            body = block.data[block.starts[begin]:block.ends[end - 1]]
            first_char = int(((head & 0xC0) != 0x80).sum())
            found[block.first + row].append({
                "item_id": items.ids[item], "edits": edits, "item_words": len(items.words[item]),
                "first_char": first_char, "last_char": first_char + int(((body & 0xC0) != 0x80).sum())})
    return found


def leak_finder(spark: SparkSession, benchmark: DataFrame, max_edits: float = 0.2, id_col: str = "item_id",
                text_col: str = "text"):
    """A function of a text column that lists the benchmark items inside each text.

    Each entry has the ``item_id``, the ``edits`` (words to insert, delete or replace), the
    item's words, and the span of characters where it stands. An item counts as contained if
    at most ``max_edits`` (below 1) of its words are edited. Case and ASCII punctuation don't matter.
    In scripts without spaces, such as Chinese, Japanese and Thai, every character counts as a
    word. Short items are sought too: below 1 / ``max_edits`` words, only word for word. Items
    with a null id or text, or without any word, are not sought; null and empty texts contain nothing.
    """
    rows = benchmark.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text")).dropna().distinct()
    blocks = -(-rows.count() // BLOCK_ITEMS)

    def finder(number: int):
        part = rows.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == number).orderBy("id", "text").toArrow()
        shared = spark.sparkContext.broadcast(Items.of(part["id"].to_pylist(), part["text"].combine_chunks(), max_edits))

        @F.arrow_udf(LEAKS)
        def find(texts: pa.Array) -> pa.Array:
            kind = pa.list_(pa.struct([("item_id", pa.int64()), *((n, pa.int32()) for n in ("edits", "item_words", "first_char", "last_char"))]))
            return pa.array(find_leaks(shared.value, texts, max_edits), kind)

        return find

    finders = [finder(number) for number in range(blocks)]

    def leaks(text: Column) -> Column:
        return F.concat(F.array().cast(LEAKS), *(find(text) for find in finders))

    return leaks


def contained_items(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item inside it: ``id_col`` and the fields of ``leak_finder``.

    Documents are read once for every 50,000 items and never shuffled. Repeated documents
    give repeated rows; an item that is listed twice under one id with two texts can appear
    twice. Other columns are not read.
    """
    find = leak_finder(docs.sparkSession, benchmark, max_edits)
    found = docs.select(F.col(id_col).alias("id"), find(F.col(text_col).cast("string")).alias("leaks"))
    return found.select(F.col("id").alias(id_col), F.inline("leaks"))
