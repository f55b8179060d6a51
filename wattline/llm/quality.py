"""A quality classifier on random-indexing word vectors.

Every word has a sparse random index vector, made from its hash. The vector of a word is the
sum of the index vectors that stand around it anywhere in the corpus. Vectors of words and
of their written forms (letter case, digits, punctuation, and whether the word repeats the
one before) are pooled per document, and a network of two layers scores the pool. A
temperature, fitted on rows the network has not seen, calibrates its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.labels import MAX_ROWS, labelled_sample
from wattline.llm.words import Words, hashed_words, mix, span_hashes

# Rows and columns of the vector table. Words share rows by hash, so it never grows.
ROWS, DIMENSIONS = 4096, 32
WINDOW = 2
_FORM = np.arange(256, dtype=np.uint8)
_FORM[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = ord("a")
_FORM[ord("A"):ord("Z") + 1] = ord("A")
_FORM[ord("0"):ord("9") + 1] = ord("0")


def terms_of(block: Words) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of each word and of its written form."""
    forms = _FORM[block.data]
    first = np.ones(len(forms), bool)
    first[1:] = forms[1:] != forms[:-1]
    first[block.starts] = True
    places = np.concatenate([[0], np.cumsum(first)])
    shapes = span_hashes(forms[first], places[block.starts], places[block.ends])
    repeats = np.zeros(len(shapes), np.uint64)
    repeats[1:] = block.hashes[1:] == block.hashes[:-1]
    repeats[block.splits[:-1][block.splits[:-1] < len(shapes)]] = 0
    # Words take the first half of the table, forms the second.
    half = np.uint64(ROWS // 2)
    return ((block.hashes % half).astype(np.int64),
            (mix(shapes + repeats) % half + half).astype(np.int64))


def index_vectors() -> np.ndarray:
    """The sparse index vector of each table row: two entries of 1 or -1."""
    random = np.random.default_rng(11)
    vectors = np.zeros((ROWS, DIMENSIONS), np.float32)
    for _ in range(2):
        vectors[np.arange(ROWS), random.integers(0, DIMENSIONS, ROWS)] += random.choice([-1, 1], ROWS)
    return vectors


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts how often each row stands near each other row, then turns counts into vectors."""
    index = index_vectors()
    sums = np.zeros((ROWS, DIMENSIONS))
    for batch in batches:
        for block in hashed_words(batch.column(0), fold_case=False):
            if not len(block.hashes):
                continue
            owner = np.repeat(np.arange(len(block.splits) - 1), np.diff(block.splits))
            words, forms = terms_of(block)
            around = index[words] + index[forms]
            context = np.zeros_like(around)
            for step in range(1, WINDOW + 1):
                same = (owner[step:] == owner[:-step])[:, None]
                context[step:] += around[:-step] * same
                context[:-step] += around[step:] * same
            for terms in (words, forms):
                order = np.argsort(terms, kind="stable")
                rows, starts = np.unique(terms[order], return_index=True)
                sums[rows] += np.add.reduceat(context[order], starts, axis=0)
    used = np.flatnonzero(np.abs(sums).sum(axis=1))
    columns = [pa.array(used)] + [pa.array(sums[used, i]) for i in range(DIMENSIONS)]
    yield pa.RecordBatch.from_arrays(columns, ["row", *(f"d{i}" for i in range(DIMENSIONS))])


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The vector table, summed over all documents and scaled to unit length.

    Each partition sends one table of fixed size.
    """
    names = [f"d{i}" for i in range(DIMENSIONS)]
    sums = (docs.select(F.col(text_col).cast("string").alias("text"))
            .mapInArrow(_context_sums, "row bigint, " + ", ".join(f"{n} double" for n in names))
            .groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toArrow())
    table = np.zeros((ROWS, DIMENSIONS))
    table[sums["row"].to_numpy()] = np.stack([sums[n].to_numpy() for n in names], axis=1)
    length = np.linalg.norm(table, axis=1, keepdims=True)
    return (table / np.where(length > 0, length, 1)).astype(np.float32)


def pooled(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """One row per text: the mean vectors of its words and of its forms, and its log length."""
    out = np.zeros((len(texts), 2 * DIMENSIONS + 1), np.float32)
    for block in hashed_words(texts, fold_case=False):
        counts = np.diff(block.splits)
        held = np.flatnonzero(counts)
        if not len(held):
            continue
        rows = block.first + held
        for part, terms in enumerate(terms_of(block)):
            sums = np.add.reduceat(table[terms], block.splits[held], axis=0)
            out[rows, part * DIMENSIONS:(part + 1) * DIMENSIONS] = sums / counts[held][:, None]
        out[rows, -1] = np.log1p(counts[held])
    return out


@dataclass
class QualityModel:
    table: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pool: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((pool - self.centre) / self.scale @ w1 + b1) @ w2 + b2[0]

    def scores(self, texts: pa.Array) -> np.ndarray:
        logits = self.logits(pooled(texts, self.table)) / self.temperature
        return 1 / (1 + np.exp(-np.clip(logits.astype(float), -500, 500)))


def _train(pool: np.ndarray, labels: np.ndarray, hidden: int, epochs: int) -> list[np.ndarray]:
    random = np.random.default_rng(5)
    layers = [random.normal(0, pool.shape[1] ** -0.5, (pool.shape[1], hidden)), np.zeros(hidden),
              random.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(pool))
        for batch in np.array_split(order, max(1, len(order) // 256)):
            x, w2 = pool[batch], layers[2]
            middle = np.tanh(x @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-np.clip(middle @ w2 + layers[3][0], -500, 500))) - labels[batch]) / len(batch)
            back = np.outer(error, w2) * (1 - middle**2)
            slopes = [x.T @ back + 1e-5 * layers[0], back.sum(0), middle.T @ error + 1e-5 * w2, np.array([error.sum()])]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                layers[i] = layers[i] - 0.005 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return layers


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature, 1 or more, with the least log loss on held-back rows."""
    tried = np.geomspace(1, 8, 43)
    signed = np.where(labels == 1, 1, -1) * logits
    return float(tried[np.argmin([np.logaddexp(0, -signed / t).mean() for t in tried])]) if len(labels) else 1.0


def _pooler(broadcast):
    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pooled(batch.column(0), broadcast.value)
            vectors = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([vectors, batch.column(1)], ["pool", "label"])
    return pool


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_rows: int = MAX_ROWS,
                hidden: int = 32, epochs: int = 30) -> QualityModel:
    """Learns word vectors from all documents and the network from at most ``max_rows`` labelled ones.

    ``labels`` has a ``doc_id`` and ``label_col`` (1: good). Without labelled documents every
    score is a half.
    """
    table = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(table)
    rows = (labelled_sample(docs, labels, label_col, max_rows).select("text", "label")
            .mapInArrow(_pooler(shared), "pool array<float>, label int").toArrow())
    label = rows["label"].to_numpy().astype(float)
    pool = rows["pool"].combine_chunks().flatten().to_numpy().reshape(len(label), 2 * DIMENSIONS + 1)
    if not len(label):
        width = 2 * DIMENSIONS + 1
        return QualityModel(table, np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(1)])
    centre, scale = pool.mean(0), pool.std(0) + 1e-3
    held_back = np.random.default_rng(3).random(len(label)) < 0.15
    model = QualityModel(table, centre, scale, _train((pool[~held_back] - centre) / scale, label[~held_back], hidden, epochs))
    model.temperature = _temperature(model.logits(pool[held_back]), label[held_back])
    return model


def quality_score(spark, model: QualityModel):
    """A function of a text column that gives the probability of good quality, 0 to 1.

    Null and empty texts are scored as texts without words.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return score
