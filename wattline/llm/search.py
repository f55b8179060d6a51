"""Ranked lexical search: the best documents for each of many items, with exact integer scores.

Documents are dealt into shards of some thousand, and each shard keeps one list per term that any
item holds. Terms belong to owners by how many documents hold them, the rarest first. A bundle per
item and shard travels from owner to owner: at each one it meets the owner's lists of its shard and
adds their contributions to the documents it carries. The terms that most documents hold come last,
and that stage selects the shard's best at once, so bundles stay sparse on the way. Every score
counts every term; nothing is left out.

No term, item or document gathers in one task: a common term has one list per shard, and items
travel in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.members import member_table, members
from wattline.llm.words import PUNCTUATION, hashed_words
from wattline.session import saved

SHARD_DOCUMENTS = 8192
BLOCK_ITEMS = 256
# A term belongs to the first owner whose share of all documents it doesn't exceed.
OWNER_SHARES = (1 / 256, 1 / 16, 1.0)
_LISTS = "shard bigint, term bigint, documents bigint, terms bigint, places binary, counts binary"
_BUNDLES = "shard bigint, block bigint, item {kind}, terms array<bigint>, weights array<bigint>, places binary, scores binary"


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Runs of 64-bit integers as one binary value each."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(8 * bounds.astype(np.int64)), pa.py_buffer(values.astype(np.int64))]).cast(pa.binary())


def _unpacked(value: bytes | None) -> np.ndarray:
    return np.frombuffer(value or b"", np.int64)


def _term_lists(broadcast):
    """One row per shard and term with its documents' places in the shard and counts; a row without
    term lists the shard's documents and their lengths."""
    def flush(number: int, ids: list[np.ndarray], lengths: list[np.ndarray], found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, lengths = np.concatenate(ids), np.concatenate(lengths)
        terms, places, counts = (np.concatenate(column) for column in zip(*found, strict=True))
        order = np.argsort(terms, kind="stable")
        terms, places, counts = terms[order], places[order], counts[order]
        edges = np.concatenate([[0], np.flatnonzero(terms[1:] != terms[:-1]) + 1, [len(terms)]]) if len(terms) else np.zeros(1, np.int64)
        bounds = np.concatenate([edges, [len(terms) + len(ids)]])
        documents = np.append(np.diff(edges), np.count_nonzero(lengths))
        total = np.append(np.zeros(len(edges) - 1, np.int64), lengths.sum())
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(documents), TaskContext.get().partitionId() << 32 | number)),
            pa.array([*terms[edges[:-1]].tolist(), None], pa.int64()), pa.array(documents), pa.array(total),
            _packed(np.concatenate([places, ids]), bounds), _packed(np.concatenate([counts, lengths]), bounds)],
            ["shard", "term", "documents", "terms", "places", "counts"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, ids, lengths, found = 0, 0, [], [], []
        for batch in batches:
            for block in hashed_words(batch.column(1), breaks=PUNCTUATION):
                size = len(block.splits) - 1
                owner = np.repeat(np.arange(size), np.diff(block.splits))
                wanted = members(broadcast.value, block.hashes)
                codes, distinct = pd.factorize(block.hashes[wanted])
                pairs, counts = np.unique(codes * size + owner[wanted], return_counts=True)
                found.append((distinct[pairs // size].view(np.int64), held + pairs % size, counts))
                ids.append(batch.column(0).slice(block.first, size).to_numpy())
                lengths.append(np.diff(block.splits))
                held += size
                if held >= SHARD_DOCUMENTS:
                    yield flush(number, ids, lengths, found)
                    number, held, ids, lengths, found = number + 1, 0, [], [], []
        if held:
            yield flush(number, ids, lengths, found)
    return read


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in hashed_words(batch.column(1), breaks=PUNCTUATION):
            owner = np.repeat(np.arange(len(block.splits) - 1), np.diff(block.splits)) + block.first
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(block.hashes.view(np.int64))], ["item", "term"])


def _best(places: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Which of the scored documents are the ``k`` best; equal scores by ascending id."""
    chosen = np.arange(len(scores))
    if len(scores) > k:
        chosen = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return chosen[np.lexsort((ids[places[chosen]], -scores[chosen]))[:k]]


def _owner_stage(documents: int, terms: int, top: int | None):
    """What a term owner does with the bundles of a shard: add its contributions, or with ``top`` also
    select the best documents."""
    def add(bundles: pa.Table, lists: pa.Table) -> pa.Table:
        postings, ids, norms = {}, None, None
        rows = sorted(zip(*(lists.column(c).to_pylist() for c in ("term", "places", "counts")), strict=True), key=lambda r: r[0] is not None)
        for term, places, counts in rows:
            places, counts = _unpacked(places), _unpacked(counts)
            if term is None:
                ids, norms = places, 25 + 75 * counts * documents // terms
            else:
                postings[term] = places, 1_000_000_000 * counts // (1000 * counts + 8 * norms[places])
        kept_places, kept_scores = [], []
        total = np.zeros(len(ids) if ids is not None else 0, np.int64)
        for own, weights, places, scores in zip(*(bundles.column(c).to_pylist() for c in ("terms", "weights", "places", "scores")), strict=True):
            total[:] = 0
            total[_unpacked(places)] = _unpacked(scores)
            for term, weight in zip(own, weights, strict=True):
                if term in postings:
                    at, parts = postings[term]
                    total[at] += weight * parts
            at = np.flatnonzero(total)
            if top:
                at = at[_best(at, total[at], ids, top)]
            kept_places.append(at)
            kept_scores.append(total[at])
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in kept_places])]).astype(np.int64)
        places, scores = np.concatenate([*kept_places, np.zeros(0, np.int64)]), np.concatenate([*kept_scores, np.zeros(0, np.int64)])
        if top:
            owner = np.repeat(np.arange(len(kept_places)), np.diff(bounds))
            doc = ids[places] if len(places) else places
            return pa.table([bundles.column("item").take(pa.array(owner)), pa.array(doc), pa.array(scores)], ["item", "doc", "score"])
        return (bundles.set_column(bundles.schema.get_field_index("places"), "places", _packed(places, bounds))
                .set_column(bundles.schema.get_field_index("scores"), "scores", _packed(scores, bounds)))
    return add


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", item_col: str = "item_id",
           text_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents for each item: ``item_col``, ``rank`` (from 1), ``id_col``, ``score``.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count
    as a-z. Terms are told apart by 64-bit hashes. A term weighs more the fewer documents hold it, and
    its repeats in a document count less and less, and less in long documents. Documents without a
    score above 0 are not returned; equal scores rank by ascending id. Ids of documents are integers.

    Null and empty texts have no terms. Rows without an id take no part. Each row of ``docs`` is a
    document, also if it repeats another; rows of ``items`` that repeat id and text count once, and
    further texts under one id extend the item. Other columns are not read.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_col).alias("item"), F.col(text_col).cast("string").alias("text")).filter("item is not null").distinct()
    kind = items.schema["item"].dataType.simpleString()
    asked = saved(items.mapInArrow(_item_terms, f"item {kind}, term bigint").groupBy("item", "term").agg(F.count("*").alias("repeats")))
    table = spark.sparkContext.broadcast(member_table(asked, F.col("term")))
    lists = saved(docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
                  .filter("id is not null").mapInArrow(_term_lists(table), _LISTS))
    totals = lists.filter("term is null").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).first()
    documents, terms = totals["documents"] or 0, max(totals["terms"] or 0, 1)

    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("held") + 1)))
    owner = F.lit(len(OWNER_SHARES) - 1)
    for number, share in reversed(list(enumerate(OWNER_SHARES[:-1]))):
        owner = F.when(F.col("held") <= share * documents, number).otherwise(owner)
    held = lists.filter("term is not null").groupBy("term").agg(F.sum("documents").alias("held"))
    blocks = math.ceil(asked.select("item").distinct().count() / BLOCK_ITEMS) or 1
    block = F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block")
    weighted = saved(asked.join(held, "term").select("item", block, "term", (weight * F.col("repeats")).alias("weight"), owner.alias("owner")))
    blocks_of = weighted.select("term", "owner", "block").distinct()
    queries = (weighted.groupBy("block", "item").agg(F.collect_list(F.struct("term", "weight")).alias("own"))
               .select("block", "item", F.col("own.term").alias("terms"), F.col("own.weight").alias("weights")))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))
    shards = lists.filter("term is null").withColumn("block", every_block)
    bundles = (shards.select("shard", "block").join(queries, "block")
               .select("shard", "block", "item", "terms", "weights", F.lit(b"").alias("places"), F.lit(b"").alias("scores")))
    for number in range(len(OWNER_SHARES)):
        own = lists.join(blocks_of.filter(F.col("owner") == number), "term").select("shard", "block", "term", "places", "counts")
        own = own.unionByName(shards.select("shard", "block", "term", "places", "counts")).toDF("of_shard", "of_block", "term", "places", "counts")
        last = number == len(OWNER_SHARES) - 1
        bundles = (bundles.groupBy("shard", "block").cogroup(own.groupBy("of_shard", "of_block"))
                   .applyInArrow(_owner_stage(documents, terms, k if last else None),
                                 f"item {kind}, doc bigint, score bigint" if last else _BUNDLES.format(kind=kind)))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return (bundles.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score"))
