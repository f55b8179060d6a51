"""A toxicity classifier that doesn't hold mentions of groups against a text.

The classifier is a logistic regression on the distinct words of a text and on their first
letters, which catch inflected and invented forms. For every labelled text that names a
group, a counterfactual text names another group in its place. Training penalises the
squared difference between the two scores, so the names of groups lose what weight they
gained by standing in toxic texts more often.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.labels import MAX_ROWS, labelled_sample
from wattline.llm.words import PUNCTUATION, hashed_words, mix, span_hashes

# Each term can stand in for any other of its line: English, German, French and Spanish.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("immigrants", "locals"), ("disabled", "elderly"),
    ("christen", "muslime", "juden", "buddhisten", "atheisten"),
    ("christliche", "muslimische", "jüdische", "hinduistische", "buddhistische"),
    ("schwarze", "weiße", "asiatische", "indigene"), ("schwule", "lesbische", "bisexuelle", "heterosexuelle"),
    ("frauen", "männer"), ("frau", "mann"), ("mädchen", "jungen"), ("einwanderer", "einheimische"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"),
    ("chrétienne", "musulmane", "juive", "hindoue", "bouddhiste", "athée"),
    ("noirs", "blancs", "asiatiques", "autochtones"), ("homosexuels", "bisexuels", "hétérosexuels"),
    ("femmes", "hommes"), ("femme", "homme"), ("filles", "garçons"), ("immigrés", "habitants"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"),
    ("cristiana", "musulmana", "judía", "hindú", "budista", "atea"),
    ("negros", "blancos", "asiáticos", "indígenas"), ("homosexuales", "bisexuales", "heterosexuales"),
    ("mujeres", "hombres"), ("mujer", "hombre"), ("niñas", "niños"), ("inmigrantes", "vecinos"),
)
PREFIX_BYTES = (4, 6)
# Features that a model can keep: a few MB.
MAX_FEATURES = 50_000


def text_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Feature hashes of blocks of texts: first text, word bounds of each text, and the hash and
    word of each feature. A word gives itself and its first 4 and 6 bytes."""
    for block in hashed_words(texts, breaks=PUNCTUATION):
        words = np.arange(len(block.hashes))
        hashes, owners = [block.hashes], [words]
        for size in PREFIX_BYTES:
            long = np.flatnonzero(block.ends - block.starts >= size)
            starts = block.starts[long]
            hashes.append(mix(span_hashes(block.data, starts, starts + size) + np.uint64(size)))
            owners.append(long)
        yield block.first, block.splits, np.concatenate(hashes), np.concatenate(owners)


def swap_terms(text: str, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str:
    """The text with each identity term replaced by the next of its line."""
    following = {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}
    pattern = r"\b(" + "|".join(map(re.escape, sorted(following, key=len, reverse=True))) + r")\b"
    return re.sub(pattern, lambda m: following[m[0].lower()], text, flags=re.IGNORECASE)


@dataclass
class ToxicityModel:
    """Sorted feature hashes with their weights, and the bias."""
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of toxicity for each text."""
        # A small table answers for most features that they are not in the model.
        maybe = np.zeros(1 << 20, bool)
        maybe[self.features & np.uint64((1 << 20) - 1)] = True
        logits = np.full(len(texts), self.bias)
        for first, splits, hashes, owners in text_features(texts):
            near = np.flatnonzero(maybe[hashes & np.uint64((1 << 20) - 1)])
            text, feature = _matched(self.features, hashes[near], owners[near], splits)
            sums = np.bincount(text, self.weights[feature], len(splits) - 1)
            logits[first:first + len(splits) - 1] += sums
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def _matched(known: np.ndarray, hashes: np.ndarray, owners: np.ndarray,
             splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text and known feature among the features of a block."""
    if not len(known) or not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = known[at] == hashes
    text = np.searchsorted(splits, owners[hit], "right") - 1
    pairs = np.unique(text * len(known) + at[hit])
    return pairs // len(known), pairs % len(known)


def _toxic_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, splits, hashes, owners in text_features(batch.column(0)):
            text = np.searchsorted(splits, owners, "right") - 1
            order = np.lexsort((hashes, text))
            text, hashes = text[order], hashes[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
            features, counts = np.unique(hashes[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(features.view(np.int64)), pa.array(counts)], ["feature", "texts"])


def _indexer(broadcast, groups):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = broadcast.value
        for batch in batches:
            texts = batch.column(0).fill_null("").to_pylist()
            swapped = [swap_terms(t, groups) for t in texts]
            named = [i for i, (a, b) in enumerate(zip(texts, swapped, strict=True)) if a.lower() != b.lower()]
            rows = [np.zeros(0, np.int32)] * (2 * len(texts))
            for offset, column in ((0, batch.column(0)), (len(texts), pa.array([swapped[i] for i in named], pa.string()))):
                for first, splits, hashes, owners in text_features(column):
                    text, feature = _matched(known, hashes, owners, splits)
                    ends = np.searchsorted(text, np.arange(len(splits)))
                    for i in range(len(splits) - 1):
                        at = first + i if offset == 0 else offset + named[first + i]
                        rows[at] = feature[ends[i]:ends[i + 1]].astype(np.int32)
            yes = np.zeros(len(texts), bool)
            yes[named] = True
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(rows[:len(texts)], pa.list_(pa.int32())), pa.array(yes),
                 pa.array(rows[len(texts):], pa.list_(pa.int32()))], ["label", "own", "has_swap", "swapped"])
    return index


def _matrix(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = np.diff(lists.offsets.to_numpy())
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy().astype(np.int64)


def _fit(labels: np.ndarray, own: tuple, named: np.ndarray, swapped: tuple, size: int,
         swap_penalty: float, weight_penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression by Adam on all rows at once."""
    rows, columns = own
    n = len(labels)
    weights, bias = np.zeros(size), float(np.log((labels.sum() + 1) / (n - labels.sum() + 1)))
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        logits = bias + np.bincount(rows, weights[columns], n)
        error = 1 / (1 + np.exp(-np.clip(logits, -500, 500))) - labels
        # Swapping leaves all but the identity terms as they are, so these differences are theirs.
        change = np.where(named, logits - bias - np.bincount(swapped[0], weights[swapped[1]], n), 0)
        pull = 2 * swap_penalty * change
        slope = (np.bincount(columns, (error + pull)[rows], size)
                 - np.bincount(swapped[1], pull[swapped[0]], size)) / n + weight_penalty * weights
        slope = np.append(slope, error.mean())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", max_rows: int = MAX_ROWS,
                 groups: Sequence[Sequence[str]] = IDENTITY_TERMS, swap_penalty: float = 1.0,
                 weight_penalty: float = 1e-5, steps: int = 300) -> ToxicityModel:
    """Fits the classifier on at most ``max_rows`` labelled documents.

    ``labels`` has a ``doc_id`` and ``label_col`` (1: toxic). Features must occur in at least
    five toxic texts of the sample. Without toxic texts every score is near 0.
    """
    spark = docs.sparkSession
    sample = labelled_sample(docs, labels, label_col, max_rows)
    counted = (sample.filter("label = 1").select("text").mapInArrow(_toxic_features, "feature bigint, texts bigint")
               .groupBy("feature").agg(F.sum("texts").alias("texts")).filter("texts >= 5")
               .orderBy(F.desc("texts"), "feature").limit(MAX_FEATURES).select("feature").toArrow())
    known = np.sort(counted["feature"].to_numpy().view(np.uint64))
    rows = (sample.select("text", "label")
            .mapInArrow(_indexer(spark.sparkContext.broadcast(known), groups),
                        "label int, own array<int>, has_swap boolean, swapped array<int>").toArrow())
    label = rows["label"].to_numpy().astype(float)
    if not len(known) or not len(label):
        return ToxicityModel(known[:0], np.zeros(0), -5.0)
    own, swapped = _matrix(rows["own"]), _matrix(rows["swapped"])
    # Keep the features that tell toxic texts from others; most are words of any text.
    toxic = label[own[0]] == 1
    share = (np.bincount(own[1][toxic], minlength=len(known)) + 0.5) / (label.sum() + 1)
    other = (np.bincount(own[1][~toxic], minlength=len(known)) + 0.5) / (len(label) - label.sum() + 1)
    kept = np.flatnonzero(np.abs(np.log(share / other)) > 1)
    place = np.full(len(known), -1)
    place[kept] = np.arange(len(kept))

    def narrowed(pairs: tuple) -> tuple:
        hit = place[pairs[1]] >= 0
        return pairs[0][hit], place[pairs[1][hit]]

    weights, bias = _fit(label, narrowed(own), rows["has_swap"].to_numpy(), narrowed(swapped), len(kept),
                         swap_penalty, weight_penalty, steps)
    return ToxicityModel(known[kept], weights, bias)


def toxicity_score(spark, model: ToxicityModel) -> Column:
    """A function of a text column that gives the probability of toxicity, 0 to 1.

    Null and empty texts get the score of a text without any known word.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return score
