"""Near-duplicate documents: an exact Jaccard join of word shingles by parity sketches.

A sketch is a row of 64-bit words. Each shingle of a document XORs its hash into one of them,
so two sketches differ in at most as many words as the two sets differ in shingles. Two sets
of a known size that are similar enough differ in at most k shingles; then, of the first
k + 1 words of each sketch in any common order, one must be equal. Joining on these words
finds every similar pair. Sets are sketched per band of sizes, and sets near the upper edge
of their band in the next one too. Words without shingles that many documents share come
first in the order, which keeps common passages from pairing everything with everything.
Words under which many sets still meet are passed over by every set that has few of them: it is
sketched by some more words, so that all its partners also share a word with it that is not crowded.

Candidates pass a second parity sketch, of at least two bits for each shingle, whose Hamming
distance is also never more than the number of differing shingles, before their shingles
are compared. Sketches of different lengths are folded to the shorter one. Under words of common
shingles, where most unrelated documents meet, the join itself compares sketches of 1,024 bits.

Documents with equal sets are one node. In a large group of near copies, nodes are first
compared with a few members that hold the same words, and only what that leaves apart is
compared pair by pair: all links count, but copies are never expanded into all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.members import member_table, members
from wattline.llm.words import Words, hashed_words, mix
from wattline.session import saved

SHINGLE_WORDS = 5
LEAST_BITS = 1024
# A shingle counts as common if more than this share of documents has it. The average document
# has room for 1 / share times its size of them, so the table stays within some MB.
COMMON_SHARE = 0.0004
# A word is crowded if more documents than this have it among their first.
CROWD = 4
# A sketch goes beyond k + 1 words by this share of its band's largest size. Similar sets then share
# one word more than these, so a set with no more crowded words than these can do without them.
SPARE = 1 / 32
# Shingles counted together before the rare ones are dropped from the count.
_COUNTED = 2_000_000


def document_shingles(block: Words) -> Iterator[tuple[int, np.ndarray]]:
    """Index and sorted distinct shingle hashes of each text with words.

    A text of fewer than five words has one shingle, its whole sequence.
    """
    words, odd = block.hashes, np.uint64(0x9FB21C651E98DF25)
    size = SHINGLE_WORDS
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        rolled = rolled * odd + words[i:i + len(rolled)]
    rolled = mix(rolled)
    for text, (first, last) in enumerate(zip(block.splits[:-1].tolist(), block.splits[1:].tolist(), strict=True)):
        if last - first >= size:
            yield block.first + text, np.unique(rolled[first:last - size + 1])
        elif last > first:
            whole = np.array([last - first], np.uint64)
            for i in range(first, last):
                whole = mix(whole * odd + words[i:i + 1])
            yield block.first + text, whole


def set_hash(shingles: np.ndarray) -> np.ndarray:
    """One hash for a whole set, as an array of length 1."""
    return mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))


def most_differing(size: int, partner: int, percent: int) -> int:
    """The most shingles that two sets of these sizes can differ in and still be similar."""
    return (100 - percent) * (size + partner) // (100 + percent)


def size_bands(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """Bands (by their largest size, a power of 4) that a set is sketched for, and k in each."""
    band = 1
    while band < size:
        band *= 4
    widest = 100 * size // percent
    yield band, most_differing(size, min(widest, band), percent)
    if widest > band:
        yield 4 * band, most_differing(size, widest, percent)


def bit_sketch(shingles: np.ndarray, length: int) -> np.ndarray:
    """The parity of the number of shingles at each of ``length`` places, 64 to a number."""
    parity = np.bincount((shingles >> np.uint64(24)).astype(np.int64) % length, minlength=length)
    return np.packbits((parity & 1).astype(np.uint8)).view(np.int64)


def sketch_words(shingles: np.ndarray, band: int, count: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``count`` words of the sketch, as hashes of position and value.

    The second result says which words are of common shingles alone. Many sets share them,
    so those rows bring a bit sketch along, the third result, that the join compares.

    Small sets get so many words that shingles practically never meet in one. A sketch has
    fewer than ``count`` words with a chance below one in a trillion.
    """
    length = np.uint64(1 << 20 if band <= 64 else band)
    places = shingles % length
    order = np.argsort(places, kind="stable")
    places, shingles = places[order], shingles[order]
    starts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    values = np.bitwise_xor.reduceat(shingles, starts)
    rare = np.ones(len(shingles), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        rare[common[at] == shingles] = 0
    content = np.minimum(np.add.reduceat(rare, starts), 3)
    words = mix(values + places[starts] * np.uint64(0xD6E8FEB86659FD93) + np.uint64(band))
    first = np.lexsort((words, -content))[:count]
    bits = bit_sketch(shingles, LEAST_BITS) if content[first[-1]] == 0 else np.zeros(LEAST_BITS // 64, np.int64)
    return words[first], content[first] == 0, bits


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document, and rows that count the shingles which several documents share."""
    held: list[np.ndarray] = []
    names = ["id", "size", "set", "bits", "shingle", "documents"]

    def counted(kind: pa.DataType) -> pa.RecordBatch:
        shingles, documents = np.unique(np.concatenate(held), return_counts=True)
        kept = documents >= max(2, COMMON_SHARE / 2 * len(held))
        n = int(kept.sum())
        return pa.RecordBatch.from_arrays(
            [pa.nulls(n, kind), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.list_(pa.int64())),
             pa.array(shingles[kept].view(np.int64)), pa.array(documents[kept])], names)

    for batch in batches:
        kind = batch.column(0).type
        sizes, sets = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.uint64)
        bits = [np.zeros(LEAST_BITS // 64, np.int64)] * len(batch)
        for block in hashed_words(batch.column(1)):
            for text, shingles in document_shingles(block):
                sizes[text] = len(shingles)
                sets[text] = set_hash(shingles)[0]
                length = max(LEAST_BITS, 2 << (len(shingles) - 1).bit_length())
                bits[text] = bit_sketch(shingles, length)
                held.append(shingles)
            if sum(map(len, held)) > _COUNTED:
                yield counted(kind)
                held.clear()
        none = pa.nulls(len(batch), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes), pa.array(sets.view(np.int64)), pa.array(bits, pa.list_(pa.int64())), none, none], names)
    if held:
        yield counted(kind)
        held.clear()
    pa.default_memory_pool().release_unused()


def _sketcher(broadcast, percent: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = broadcast.value
        for batch in batches:
            for block in hashed_words(batch.column(0)):
                words, shared, bits = [np.zeros(0, np.uint64)], [np.zeros(0, bool)], [np.zeros(LEAST_BITS // 64, np.int64)]
                sets, sizes, bands = [], [], []
                for _, shingles in document_shingles(block):
                    own = set_hash(shingles)[0]
                    for band, differing in size_bands(len(shingles), percent):
                        for column, part in zip((words, shared, bits), sketch_words(shingles, band, differing + 1 + int(band * SPARE), common), strict=True):
                            column.append(part)
                        sets.append((own, len(words[-1])))
                        sizes.append(len(shingles))
                        bands.append(band)
                repeats = [n for _, n in sets]
                spread = np.repeat(np.stack(bits), [0, *repeats], axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(words).view(np.int64)),
                     pa.array(np.repeat(np.array([s for s, _ in sets], np.uint64), repeats).view(np.int64)),
                     pa.array(np.repeat(np.array(sizes, np.int32), repeats)), pa.array(np.repeat(np.array(bands, np.int32), repeats)),
                     pa.StructArray.from_arrays([pa.array(b) for b in np.ascontiguousarray(spread.T)], [f"b{i}" for i in range(LEAST_BITS // 64)],
                                                mask=pa.array(~np.concatenate(shared)))], ["word", "set", "size", "band", "bits"])
    return sketch


def _shingler(broadcast):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(members(broadcast.value, batch.column(2).to_numpy())))
            for block in hashed_words(batch.column(1)):
                texts, lists = [], []
                for text, shingles in document_shingles(block):
                    texts.append(text)
                    lists.append(shingles)
                if texts:
                    sets = np.concatenate([set_hash(shingles) for shingles in lists]).view(np.int64)
                    ends = np.concatenate([[0], np.cumsum([len(shingles) for shingles in lists])])
                    every = pa.array(np.concatenate(lists).view(np.int64))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(texts)), pa.array(sets),
                                                      pa.ListArray.from_arrays(pa.array(ends, pa.int32()), every)], ["id", "set", "shingles"])
            # Workers live on; what they no longer use goes back to the machine.
            pa.default_memory_pool().release_unused()
    return read


def _shingles_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set`` and its ``shingles`` for the documents in ``wanted`` (``set``, ``id``)."""
    shared = docs.sparkSession.sparkContext.broadcast(member_table(wanted, F.xxhash64("id")))
    kind = docs.schema["id"].dataType.simpleString()
    return (docs.filter("id is not null").withColumn("hash", F.xxhash64("id"))
            .mapInArrow(_shingler(shared), f"id {kind}, set bigint, shingles array<bigint>")
            .join(wanted, ["id", "set"]).select("set", "shingles").dropDuplicates(["set"]))


def linked_components(links: DataFrame) -> DataFrame:
    """Connected components of links ``a``, ``b``: ``set`` and the least member, ``component``.

    Every node takes the least label around it and then the label of that label, until
    nothing changes: about as many rounds as the logarithm of the longest path.
    """
    links = saved(links.select("a", "b"))
    both = links.union(links.select("b", "a"))
    labels = saved(both.groupBy(F.col("a").alias("set")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        around = (both.join(labels.select(F.col("set").alias("b"), "component"), "b")
                  .groupBy(F.col("a").alias("set")).agg(F.min("component").alias("near")))
        nearer = labels.join(around, "set").select("set", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        jumped = saved(nearer.join(labels.select(F.col("set").alias("new"), F.col("component").alias("next")), "new", "left")
                  .select("set", "old", F.least("new", F.coalesce("next", "new")).alias("component")))
        labels = jumped.select("set", "component")
        if jumped.filter("component <> old").isEmpty():
            return labels


def joined_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """The components after more links ``a``, ``b``. Only links between different components count."""
    def label(key: str) -> DataFrame:
        return components.select(F.col("set").alias(key), F.col("component").alias(f"of_{key}"))

    between = (links.join(label("a"), "a", "left").join(label("b"), "b", "left")
               .select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")).filter("a <> b").distinct())
    new = linked_components(between)
    renamed = components.join(new.select(F.col("set").alias("component"), F.col("component").alias("into")), "component", "left")
    return saved(renamed.select("set", F.coalesce("into", "component").alias("component"))
                 .unionByName(new.join(components, "set", "left_anti").select("set", "component")))


def _folded(own: str, other: str) -> Column:
    """A bit sketch XORed down to the length of the other, if that is shorter."""
    size, length = F.size(own), F.size(other)

    def column(i: Column) -> Column:
        return F.aggregate(F.sequence(i, size - 1, length), F.lit(0).cast("bigint"), lambda x, k: x.bitwiseXOR(F.get(own, k)))

    return F.when(size <= length, F.col(own)).otherwise(F.transform(F.sequence(F.lit(0), length - 1), column))


def _similar(pairs: DataFrame, sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose sets are similar."""
    def side(table: DataFrame, key: str, *columns: str) -> DataFrame:
        return table.select(F.col("set").alias(key), *(F.col(c).alias(f"{c}_{key}") for c in columns))

    differing = F.aggregate(F.zip_with(_folded("bits_a", "bits_b"), _folded("bits_b", "bits_a"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, x: total + x)
    both = F.col("size_a") + F.col("size_b")
    close = saved(pairs.join(side(sets, "a", "size", "bits"), "a").join(side(sets, "b", "size", "bits"), "b")
             .filter(differing * (100 + percent) <= both * (100 - percent)).select("a", "b", "size_a", "size_b"))
    needed = close.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    shingles = saved(_shingles_of(docs, saved(sets.select("set", "id").join(needed, "set"))))
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (close.join(side(shingles, "a", "shingles"), "a").join(side(shingles, "b", "shingles"), "b")
            .select("a", "b", both.alias("both"), shared.alias("shared"))
            .filter(F.col("shared") * 100 >= (F.col("both") - F.col("shared")) * percent).select("a", "b"))


def near_copies(docs: DataFrame, percent: int = 75, rounds: int = 2, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Groups documents whose sets of five-word shingles are at least ``percent`` % similar.

    Returns one row per input row: ``id_col``, ``n_shingles`` and ``component_id``, the least
    id that links lead to, its own included. Null and empty texts, and texts without words,
    have no shingles and no links. Rows with equal texts are linked, also under one id. Other
    columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    summary = saved(docs.mapInArrow(_summaries, f"id {kind}, size bigint, set bigint, bits array<bigint>, "
                                                "shingle bigint, documents bigint"))
    rows = summary.filter("shingle is null").select("id", "size", "set", "bits")
    least = COMMON_SHARE * rows.count()
    common = (summary.filter("shingle is not null").groupBy("shingle").agg(F.sum("documents").alias("documents"))
              .filter(F.col("documents") >= max(2.0, least)).select("shingle").toArrow())
    common = spark.sparkContext.broadcast(np.sort(common["shingle"].to_numpy().view(np.uint64)))

    by_word = Window.partitionBy("word")
    bits = ", ".join(f"b{i}: bigint" for i in range(LEAST_BITS // 64))
    held = saved(docs.select("text").mapInArrow(_sketcher(common, percent), f"word bigint, set bigint, size int, band int, bits struct<{bits}>")
            .withColumns({"least": F.min("set").over(by_word), "most": F.max("set").over(by_word), "crowded": F.count("*").over(by_word) > CROWD})
            .filter("least <> most").select("word", "set", "size", "band", "bits", "crowded").distinct())
    bound = (held.groupBy("set", "band").agg(F.count_if("crowded").alias("words"))
             .filter(F.col("words") > F.col("band") * SPARE).select("set", "band"))
    held = saved(held.filter("not crowded").unionByName(held.filter("crowded").join(bound, ["set", "band"], "left_semi")).drop("crowded", "band"))
    sets = saved(rows.filter("size > 0").join(held.select("set").distinct(), "set")
            .groupBy("set").agg(F.min("id").alias("id"), F.max("size").alias("size"), F.first("bits").alias("bits")))

    components = spark.createDataFrame([], "set bigint, component bigint")
    differing = F.coalesce(F.expr(" + ".join(f"bit_count(bits.b{i} ^ other_bits.b{i})" for i in range(LEAST_BITS // 64))), F.lit(0))
    fits = ((F.least("size", "other_size") * 100 >= F.greatest("size", "other_size") * percent)
            & (differing * (100 + percent) <= (F.col("size") + F.col("other_size")) * (100 - percent)))

    def labelled() -> DataFrame:
        return held.join(components, "set", "left").withColumn("component", F.coalesce("component", "set"))

    for number in range(rounds):
        # Each node meets the few members that come first, by a hash of their own, under most of its words.
        first = F.min(F.struct(F.xxhash64("set", F.lit(number)).alias("order"), "set", "component", "size", "bits")).over(by_word)
        met = (labelled().withColumn("first", first)
               .select("set", "component", "size", "bits", F.col("first.set").alias("other"),
                       F.col("first.component").alias("other_component"), F.col("first.size").alias("other_size"),
                       F.col("first.bits").alias("other_bits"))
               .filter((F.col("component") != F.col("other_component")) & fits)
               .groupBy("set", "other").count())
        most = Window.partitionBy("set").orderBy(F.desc("count"), "other")
        pairs = met.withColumn("place", F.row_number().over(most)).filter("place <= 3").select(F.col("set").alias("a"), F.col("other").alias("b"))
        components = joined_components(components, _similar(pairs, sets, docs, percent))

    # Under each word, what is outside of its largest component meets everything but its own component.
    now = saved(labelled())
    largest = (now.groupBy("word", "component").count().groupBy("word")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("components"))
               .filter("components > 1").select("word", "largest"))
    apart = now.join(largest, "word").filter("component <> largest")
    others = now.select("word", F.col("set").alias("other"), F.col("component").alias("other_component"), F.col("size").alias("other_size"),
                        F.col("bits").alias("other_bits"))
    once = (F.col("other_component") == F.col("largest")) | (F.col("set") < F.col("other"))
    pairs = (apart.join(others, (apart["word"] == others["word"]) & (F.col("component") != F.col("other_component")) & fits & once)
             .select(F.least("set", "other").alias("a"), F.greatest("set", "other").alias("b")).distinct())
    components = joined_components(components, _similar(pairs, sets, docs, percent))

    # The least id of each set, then of each component.
    owners = rows.filter("size > 0").groupBy("set").agg(F.min("id").alias("owner")).join(components, "set", "left")
    owners = saved(owners.withColumn("component", F.coalesce("component", "set")))
    smallest = owners.groupBy("component").agg(F.min("owner").alias("component_id"))
    named = owners.join(smallest, "component").select("set", "component_id")
    return (rows.withColumn("set", F.when(F.col("size") > 0, F.col("set"))).join(named, "set", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))
