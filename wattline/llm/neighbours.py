"""Approximate nearest neighbours by cross-polytope hashing.

Vectors are scaled into the unit ball and get one more coordinate that puts them on its
surface, where the largest inner product is the smallest angle. A pseudo-rotation (random
signs and a fast Hadamard transform, three times) turns them, and the signed axis nearest to
the result is the bucket. Each of several tables has rotations of its own. A query also
looks into the buckets of the next nearest axes. What shares a bucket with a query is
ranked by its exact inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.session import saved

# Vectors that share a bucket and a task at most; larger buckets are split.
GROUP_ROWS, GROUP_QUERIES = 20_000, 4_000
# Tables are doubled up to this number if probing more buckets alone doesn't reach the recall.
MAX_TABLES = 64
# Vectors that the number of probed buckets is chosen on.
SAMPLE_ROWS, SAMPLE_QUERIES = 8_000, 200
_KEYS = ["table", "bucket", "part", "query_part"]


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, scaled to keep lengths."""
    n, size = x.shape
    step = 1
    while step < size:
        pairs = x.reshape(n, size // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        step *= 2
    return x / math.sqrt(size)


@dataclass
class Hasher:
    """Rotations of every table. ``largest`` is the greatest length of an indexed vector."""
    signs: np.ndarray
    largest: float
    probes: int = 1

    @staticmethod
    def of(dimensions: int, largest: float, tables: int, polytopes: int, seed: int = 17) -> Hasher:
        size = 1 << max(1, math.ceil(math.log2(dimensions + 1)))
        return Hasher(np.random.default_rng(seed).choice([-1.0, 1.0], (tables, polytopes, 3, size)), largest)

    def buckets(self, vectors: np.ndarray, probes: int, is_query: bool) -> np.ndarray:
        """The nearest ``probes`` buckets per vector and table, nearest first."""
        tables, polytopes, _, size = self.signs.shape
        x = np.zeros((len(vectors), size))
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        x[:, :vectors.shape[1]] = vectors / (length if is_query else self.largest)
        if not is_query:
            x[:, vectors.shape[1]] = np.sqrt(np.maximum(0, 1 - (length[:, 0] / self.largest) ** 2))
        out = np.empty((len(x), tables, probes), np.int64)
        for table in range(tables):
            codes = np.zeros((len(x), 1), np.int64)
            nearness = np.zeros((len(x), 1))
            for signs in self.signs[table]:
                turned = x
                for flips in signs:
                    turned = hadamard(turned * flips)
                axes = np.concatenate([turned, -turned], axis=1)
                first = _largest(axes, min(probes, 2 * size))
                both = nearness[:, :, None] + np.take_along_axis(axes, first, 1)[:, None, :]
                joined = codes[:, :, None] * (2 * size) + first[:, None, :]
                both, joined = both.reshape(len(x), -1), joined.reshape(len(x), -1)
                best = _largest(both, min(probes, both.shape[1]))
                nearness, codes = np.take_along_axis(both, best, 1), np.take_along_axis(joined, best, 1)
            out[:, table] = codes
        return out


def _largest(values: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` largest values of each row, largest first."""
    if count == 1:
        return values.argmax(axis=1)[:, None]
    if count < values.shape[1]:
        top = np.argpartition(-values, count - 1, axis=1)[:, :count]
        return np.take_along_axis(top, np.argsort(-np.take_along_axis(values, top, 1), axis=1, kind="stable"), 1)
    return np.argsort(-values, axis=1, kind="stable")


def probes_for_recall(hasher: Hasher, sample: np.ndarray, neighbours: int, recall: float) -> int | None:
    """The fewest probes per table that find the wanted share of true neighbours in a sample.

    None if two probes for each axis don't find it.
    """
    queries = sample[:SAMPLE_QUERIES]
    near = queries @ sample.T
    near[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    true = _largest(near, min(neighbours, len(sample) - 1))
    own = hasher.buckets(sample, 1, is_query=False)[:, :, 0]
    most = 2 * hasher.signs.shape[-1]
    probed = hasher.buckets(queries, most, is_query=True)
    # The first probe that reaches each true neighbour, in whichever table comes first.
    reached = np.full(true.shape, most)
    for table in range(probed.shape[1]):
        hit = probed[:, None, table, :] == own[true, table][:, :, None]
        reached = np.minimum(reached, np.where(hit.any(2), hit.argmax(2), most))
    needed = int(np.quantile(reached, recall, method="higher")) + 1 if reached.size else 1
    return needed if needed <= most else None


def fitted_hasher(sample: np.ndarray, largest: float, tables: int, polytopes: int, neighbours: int, recall: float) -> Hasher:
    """A hasher whose tables and probes find the wanted share of true neighbours in a sample."""
    while tables <= MAX_TABLES:
        hasher = Hasher.of(sample.shape[1], largest, tables, polytopes)
        probes = probes_for_recall(hasher, sample, neighbours, recall)
        if probes is not None:
            hasher.probes = probes
            return hasher
        tables *= 2
    raise ValueError(f"{MAX_TABLES} tables don't find {recall:.0%} of the neighbours; ask for less")


def _matrix(vectors: pa.Array) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(float)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """One row (``id``, ``vector``) per id whose vector can be compared.

    Null and zero vectors, and vectors with null or non-finite components, take no part, nor
    do those of another length than most. An id that is repeated with different vectors keeps
    the least in sort order.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & F.col("vector").isNotNull()).filter(finite)
            .filter(F.exists("vector", lambda x: x != 0)))
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").limit(1)
    return (rows.filter(F.size("vector") == usual.select("length").scalar())
            .groupBy("id").agg(F.min("vector").alias("vector")))


def _hashed(broadcast, is_query: bool):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = broadcast.value
        for batch in batches:
            if not len(batch):
                continue
            found = hasher.buckets(_matrix(batch.column(1)), hasher.probes if is_query else 1, is_query)
            tables, probes = found.shape[1:]
            rows = np.repeat(np.arange(len(batch)), tables * probes)
            table = np.tile(np.repeat(np.arange(tables), probes), len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(table), pa.array(found.ravel())],
                                             ["id", "table", "bucket"])
    return place


def _ranker(count: int):
    def rank(queries: pa.Table, rows: pa.Table) -> pa.Table:
        """The best of one group of rows for each query of the group."""
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(queries) and len(rows):
            index, ids, query_ids = _matrix(rows["vector"]).T, rows["id"].to_numpy(), queries["id"].to_numpy()
            parts = []
            for first in range(0, len(queries), 256):
                scores = _matrix(queries["vector"].slice(first, 256)) @ index
                best = _largest(scores, min(count, scores.shape[1]))
                parts.append((np.repeat(query_ids[first:first + 256], best.shape[1]), ids[best].ravel(),
                              np.take_along_axis(scores, best, 1).ravel()))
            found = [np.concatenate(x) for x in zip(*parts, strict=True)]
        return pa.table({"query": found[0], "id": found[1], "near": found[2]})
    return rank


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _ranked(probing: DataFrame, indexed: DataFrame, entries: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest entries (``query``, ``id``, ``near``) among those that share a bucket with a query.

    A bucket is dealt to as many tasks as its rows and queries need.
    """
    sizes = (indexed.groupBy("table", "bucket").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("parts"))
             .join(probing.groupBy("table", "bucket").agg(F.ceil(F.count("*") / GROUP_QUERIES).alias("query_parts")),
                   ["table", "bucket"]))

    def dealt(rows: DataFrame, own: str, own_parts: str, other: str, other_parts: str) -> DataFrame:
        return (rows.join(sizes, ["table", "bucket"])
                .withColumn(own, F.pmod(F.xxhash64("id"), F.col(own_parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other_parts) - 1)))
                .join(entries.select(F.col("entry").alias("id"), "vector"), "id")
                # New columns, so that the two sides share none.
                .select(*(F.col(c).alias(c) for c in (*_KEYS, "id", "vector"))))

    queries = dealt(probing, "query_part", "query_parts", "part", "parts")
    rows = dealt(indexed, "part", "parts", "query_part", "query_parts")
    found = (queries.groupBy(*_KEYS).cogroup(rows.groupBy(*_KEYS))
             .applyInArrow(_ranker(count), "query bigint, id bigint, near double"))
    best = Window.partitionBy("query").orderBy(F.desc("near"), "id")
    return (found.groupBy("query", "id").agg(F.max("near").alias("near"))
            .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= count).drop("place"))


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = 20, recall: float = 0.96, tables: int = 8,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The nearest vectors, by largest inner product, of every vector for which ``is_query`` holds.

    ``is_query`` is a condition on the column ``id``. All usable vectors are indexed. The
    number of probed buckets is the least that finds ``recall`` of the true neighbours in a
    sample of 8,000 vectors; tables are added if that takes too many, and a ``ValueError`` says
    that even those don't do. A query whose buckets hold too few vectors is ranked against all
    vectors, so that each gets as many neighbours as there are. Returns up to ``neighbours`` rows per query, nearest first and
    ties by smaller id: ``query_id``, ``rank`` from 1, ``id_col`` and ``score``. A vector is
    never its own neighbour; another row with the same vector is. See ``usable_vectors`` for
    rows that take no part. Other columns are not read.
    """
    spark = vectors.sparkSession
    usable = saved(usable_vectors(vectors, id_col, vector_col))
    # Equal vectors are one entry of the index, which keeps as many ids as an answer can need.
    by_vector = Window.partitionBy("vector").orderBy("id")
    entries = saved(usable.withColumn("place", F.row_number().over(by_vector)).filter(F.col("place") <= neighbours + 1)
               .groupBy("vector").agg(F.min("id").alias("entry"), F.sort_array(F.collect_list("id")).alias("ids")))
    facts = entries.agg(F.count("*"), F.max(F.sqrt(_dot(F.col("vector"), F.col("vector")))),
                        F.max(F.size("vector")), F.sum(F.size("ids"))).first()
    empty = spark.createDataFrame([], f"query_id bigint, rank int, {id_col} bigint, score double")
    if not facts[0]:
        return empty
    size = 2 << max(1, math.ceil(math.log2(facts[2] + 1)))
    polytopes = max(1, round(math.log(max(1, facts[0] / 400), size)))
    sample = _matrix(entries.orderBy(F.xxhash64("entry")).limit(SAMPLE_ROWS).select("vector").toArrow()["vector"])
    in_sample = max(1, round(neighbours * len(sample) / facts[0]))
    shared = spark.sparkContext.broadcast(fitted_hasher(sample, facts[1], tables, polytopes, in_sample, recall))

    asked = usable.filter(is_query).select("id", "vector").join(entries.select("vector", "entry"), "vector").select("id", "entry")
    asking = entries.join(asked.select("entry").distinct(), "entry", "left_semi")
    ids = "id bigint, table bigint, bucket bigint"
    indexed = entries.select(F.col("entry").alias("id"), "vector").mapInArrow(_hashed(shared, False), ids)
    probing = asking.select(F.col("entry").alias("id"), "vector").mapInArrow(_hashed(shared, True), ids)
    kept = saved(_ranked(saved(probing), saved(indexed), entries, neighbours + 1))
    # Whose buckets held too little is ranked against everything, as one bucket dealt to many tasks.
    held = (kept.join(entries.select(F.col("entry").alias("id"), F.size("ids").alias("held")), "id")
            .groupBy(F.col("query").alias("entry")).agg(F.sum("held").alias("held")))
    wanted = min(neighbours + 1, facts[3])
    one_bucket = [F.col("entry").alias("id"), F.lit(0).cast("bigint").alias("table"), F.lit(0).cast("bigint").alias("bucket")]
    short = saved(asking.select("entry").join(held.filter(F.col("held") >= wanted), "entry", "left_anti").select(*one_bucket))
    if not short.isEmpty():
        exact = _ranked(short, entries.select(*one_bucket), entries, neighbours + 1)
        kept = kept.join(short.select(F.col("id").alias("query")), "query", "left_anti").unionByName(exact)
    vector = entries.select(F.col("entry").alias("id"), "vector", "ids")
    scored = (kept.join(vector, "id").join(entries.select(F.col("entry").alias("query"), F.col("vector").alias("own")), "query")
              .select("query", F.explode("ids").alias(id_col), _dot(F.col("own"), F.col("vector")).alias("score")))
    order = Window.partitionBy("query").orderBy(F.desc("score"), id_col)
    lists = (scored.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= neighbours + 1)
             .select("query", id_col, "score"))
    answer = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return (asked.select(F.col("id").alias("query_id"), F.col("entry").alias("query")).join(lists, "query")
            .filter(F.col(id_col) != F.col("query_id"))
            .withColumn("rank", F.row_number().over(answer)).filter(F.col("rank") <= neighbours)
            .select("query_id", "rank", id_col, "score"))
