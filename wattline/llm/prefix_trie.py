"""A trie of conversations by their turns, for prompts that can share a cached prefix.

Every conversation becomes its row of turn ids, and equal conversations become one row with a count.
The trie begins as one container of such rows. A container with too many rows bursts: the turns that
all of its rows share, and the point where they part, become heads of the trie, and the next turn's id
deals the rest of each row to a new container. The remaining containers are small. They are sorted and
swept once: a stack holds the turns of the current row, and a node is complete when the sweep leaves it.
Sums over subtrees then rise from the containers through the heads.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.session import saved

# Different conversations that one container may hold.
CONTAINER_ROWS = 2048
WORD = r"[^\x20\x09-\x0D]+"
_EMITTED = 20_000
_LISTED_BYTES = 1 << 20
_NODE = "conv {kind}, depth bigint, parent_conv {kind}, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ending string"


class Trie(NamedTuple):
    """``nodes``: a row per distinct sequence of first turns (see ``prefix_trie``). ``ends``: for every
    conversation the ``ending`` of the node at which it ends."""
    nodes: DataFrame
    ends: DataFrame


class _Node:
    __slots__ = ("words", "conv", "n", "leaves", "saved", "ending", "children")

    def __init__(self, words: int):
        self.words, self.conv, self.n, self.leaves, self.saved = words, None, 0, 0, 0
        self.ending, self.children = None, []

    def close(self) -> None:
        self.leaves = self.leaves or 1
        self.saved += (self.n - 1) * self.words

    def take(self, child: _Node) -> None:
        """Adds a complete child."""
        self.n, self.leaves, self.saved = self.n + child.n, self.leaves + child.leaves, self.saved + child.saved
        self.conv = child.conv if self.conv is None else min(self.conv, child.conv)
        self.children.append((child.conv, child.n, len(child.children), child.leaves, child.saved, child.ending))


def _sweep(schema: pa.Schema):
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        stack: list[_Node] = []
        container, parent, depth, before = None, None, 0, []

        def leave(length: int) -> None:
            """Completes the nodes beyond the first ``length`` turns; their children now know their parent."""
            while len(stack) > length + 1:
                node = stack.pop()
                emit(node, depth + len(stack))
                stack[-1].take(node)

        def emit(node: _Node, at: int) -> None:
            node.close()
            out.extend((conv, at + 1, node.conv, n, children, leaves, total, ending, None)
                       for conv, n, children, leaves, total, ending in node.children)

        def finish() -> None:
            if stack:
                leave(0)
                top = stack.pop()
                emit(top, depth)
                out.append((top.conv, depth, None, top.n, len(top.children), top.leaves, top.saved, top.ending, parent))

        def batch() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), schema.types, strict=True)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for rows in batches:
            for key, above, at, entered, turns, words, n, conv, ending in zip(*(c.to_pylist() for c in rows.columns), strict=True):
                if key != container:
                    finish()
                    container, parent, depth, before = key, above, at, []
                    stack.append(_Node(entered))
                shared = next((i for i, (a, b) in enumerate(zip(before, turns, strict=False)) if a != b), min(len(before), len(turns)))
                leave(shared)
                stack.extend(_Node(w) for w in words[shared:])
                node, before = stack[-1], turns
                node.n, node.ending = node.n + n, ending
                node.conv = conv if node.conv is None else min(node.conv, conv)
                if len(out) > _EMITTED:
                    yield batch()
        finish()
        if out:
            yield batch()
    return sweep


def _burst(rows: DataFrame, large: DataFrame) -> DataFrame:
    """Deals the rows of large containers to new ones by the turn after those that all rows share."""
    shared = F.col("shared")
    return (rows.join(large.select("container", "shared"), "container").filter(F.size("turns") > shared)
            .select(F.md5(F.concat("container", F.get("turns", shared))).alias("container"), F.col("container").alias("parent"),
                    (F.col("depth") + shared + 1).alias("depth"), F.get("words", shared).alias("entered"),
                    F.slice("turns", shared + 2, F.size("turns")).alias("turns"), F.slice("words", shared + 2, F.size("words")).alias("words"),
                    "n", "conv", "ending"))


def _large_containers(rows: DataFrame, limit: int) -> DataFrame:
    """Containers with more than ``limit`` rows, and how many first turns all of their rows share."""
    least = F.min(F.struct("turns", "words", "ending"))
    large = rows.groupBy("container").agg(
        F.count("*").alias("rows"), F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("entered").alias("entered"),
        F.sum("n").alias("n"), F.min("conv").alias("conv"), least.alias("least"), F.max("turns").alias("most")).filter(F.col("rows") > limit)
    alike = F.zip_with("least.turns", "most", lambda a, b: F.coalesce(a == b, F.lit(False)))
    parted = F.array_position(alike, False)
    shared = F.when(parted > 0, parted - 1).otherwise(F.size(alike)).cast("int")
    return large.withColumn("shared", shared).select(
        "container", "parent", "depth", "n", "conv", "shared",
        F.concat(F.array("entered"), F.slice("least.words", F.lit(1), F.col("shared"))).alias("words"),
        F.when(F.size("least.turns") == F.col("shared"), F.col("least.ending")).alias("ending"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, container_rows: int = CONTAINER_ROWS,
                conv_col: str = "conv_id") -> Trie:
    """The trie of all conversations in ``turns`` (``conv_col``, ``turn``, ``role``, ``text``).

    A node stands for a distinct sequence of first turns, and the conversations that begin so are its
    members; the root has none. Nodes have ``conv`` (the smallest member), ``depth``, ``parent_conv``
    (the parent's ``conv``; null at the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes
    in the subtree), ``saved_tokens`` (over the subtree, the words of each node's last turn once for every
    member but one) and ``ending``, which names the conversations that end there in ``ends`` (null: none).

    Turns are ordered by ``turn``, null first, and those with the same number by their contents; a
    repeated row is a further turn. Null roles and texts count as empty. Rows without a conversation id
    take no part. ``conversations`` may name conversations (``conv_col``) that have no turns. Without any
    conversation there are no nodes. A conversation's turn ids, 40 bytes each, must fit in memory. Other
    columns are not read.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn").alias("turn"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
                    F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))
    paths = (turns.filter(F.col(conv_col).isNotNull()).groupBy(F.col(conv_col).alias("conv"))
             .agg(F.sort_array(F.collect_list(turn)).alias("path")).select("conv", F.col("path.id").alias("turns"), F.col("path.words").alias("words")))
    if conversations is not None:
        named = conversations.select(F.col(conv_col).alias("conv")).filter("conv is not null").distinct()
        paths = paths.join(named, "conv", "full")
    paths = saved(paths.select("conv", F.coalesce("turns", F.expr("cast(array() as array<string>)")).alias("turns"),
                               F.coalesce("words", F.expr("cast(array() as array<bigint>)")).alias("words"))
                  .withColumn("ending", F.md5(F.array_join("turns", ""))))
    kind = paths.schema["conv"].dataType.simpleString()

    rows = saved(paths.groupBy("ending").agg(F.count("*").alias("n"), F.min("conv").alias("conv"), F.first("turns").alias("turns"), F.first("words").alias("words"))
                 .select(F.lit("").alias("container"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("bigint").alias("depth"),
                         F.lit(0).cast("bigint").alias("entered"), "turns", "words", "n", "conv", "ending"))
    small, heads = [], []
    while True:
        large = saved(_large_containers(rows, container_rows))
        if large.isEmpty():
            small.append(rows)
            break
        small.append(rows.join(large.select("container"), "container", "left_anti"))
        heads.append(large)
        rows = saved(_burst(rows, large))

    containers = small[0]
    for more in small[1:]:
        containers = containers.unionByName(more)
    node, empty = _NODE.format(kind=kind), turns.sparkSession.createDataFrame([], f"{_NODE.format(kind=kind)}, parent string")
    swept = saved(containers.repartition("container").sortWithinPartitions("container", "turns")
                  .mapInArrow(_sweep(_arrow_schema(empty)), f"{node}, parent string"))

    # Each head takes the sums of the containers and heads right below it, the deepest heads first.
    tops, nodes = swept.filter("parent is not null"), []
    for large in reversed(heads):
        below = tops.groupBy(F.col("parent").alias("container")).agg(
            F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below"))
        step = F.posexplode(F.transform("words", lambda w, i: F.aggregate(F.slice("words", i + 1, F.size("words")), F.lit(0).cast("bigint"), lambda a, b: a + b)))
        last = F.col("step") == F.col("shared")
        found = saved(large.join(below, "container").select("*", step.alias("step", "rest")).select(
            "conv", (F.col("depth") + F.col("step")).alias("depth"), F.when(F.col("step") > 0, F.col("conv")).alias("parent_conv"), F.col("n").alias("n_convs"),
            F.when(last, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves", (F.col("below") + (F.col("n") - 1) * F.col("rest")).alias("saved_tokens"),
            F.when(last, F.col("ending")).alias("ending"), F.when(F.col("step") == 0, F.col("parent")).alias("parent")))
        nodes.append(found)
        tops = tops.unionByName(found.filter("parent is not null"))
    every = swept
    for found in nodes:
        every = every.unionByName(found)
    if heads:
        names = heads[0].select("container", "conv")
        for large in heads[1:]:
            names = names.unionByName(large.select("container", "conv"))
        every = (every.join(names.select(F.col("container").alias("parent"), F.col("conv").alias("above")), "parent", "left")
                 .withColumn("parent_conv", F.coalesce("parent_conv", "above")))
    return Trie(every.select(*[c for c in empty.columns if c != "parent"]), paths.select("ending", "conv"))


def _arrow_schema(empty: DataFrame) -> pa.Schema:
    return empty.toArrow().schema


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins runs of sorted ids of one ending with commas, about a MB to a row."""
    for batch in batches:
        endings, convs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        rows, start, size = [], 0, 0
        for i, ending in enumerate(endings):
            size += len(str(convs[i])) + 1
            if i + 1 == len(endings) or endings[i + 1] != ending or size > _LISTED_BYTES:
                rows.append((ending, convs[start], ",".join(map(str, convs[start:i + 1]))))
                start, size = i + 1, 0
        if rows:
            ending, first, ids = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(ending), pa.array(first, batch.column(1).type), pa.array(ids)], ["ending", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        done = []
        for ending, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if ending != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = ending, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["ending", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["ending", "ends_sha256"])


def end_digests(trie: Trie) -> DataFrame:
    """The nodes with ``ends_sha256``: the SHA-256 of the ascending ids of the conversations that end
    there, joined by commas (null ``ending``: of an empty string).

    The ids are sorted over all tasks and packed, so one task reads a node's list, however long, as a
    few rows and never holds it whole.
    """
    packed = (trie.ends.repartitionByRange("ending", "conv").sortWithinPartitions("ending", "conv")
              .mapInArrow(_lists, f"ending string, first {trie.ends.schema['conv'].dataType.simpleString()}, ids string"))
    digests = packed.repartition("ending").sortWithinPartitions("ending", "first").mapInArrow(_digests, "ending string, ends_sha256 string")
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return trie.nodes.join(digests, "ending", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
