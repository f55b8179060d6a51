"""The conversation trie against a plain one in Python, with containers of every size.

All turns are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from wattline.llm.prefix_trie import end_digests, prefix_trie
from wattline.session import ship_library


def _plain(paths: dict) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, tokens = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[c] for c in below) or 1
        own = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        tokens[path] = sum(tokens[c] for c in below) + (len(members[path]) - 1) * own
    out = []
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(path))
        out.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children[path]),
                    leaves[path], tokens[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("container_rows", [1, 4, 1000])
def test_trie_equals_a_plain_one(spark, container_rows):
    ship_library(spark)
    choice = random.Random(5)
    opening = [("system", "be brief and kind")] + [("user", f"question {i}") for i in range(4)]
    paths: dict[int, list] = {}
    for conv in range(60):
        path = opening[:choice.randint(0, 5)] + [(choice.choice("ab"), choice.choice(["", "x y", "z"])) for _ in range(choice.randint(0, 4))]
        paths[conv] = path
    paths |= {conv: opening * 2 for conv in range(100, 130)}
    paths[200] = [("user", f"turn {i}") for i in range(300)]
    rows = [(conv, turn, role or None, text or None, 7) for conv, path in paths.items() for turn, (role, text) in enumerate(path)]
    rows.append((None, 0, "user", "no conversation", 7))
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth int")
    convs = spark.createDataFrame([(c,) for c in paths], "conv_id bigint")
    nodes = end_digests(prefix_trie(turns, convs, container_rows))
    found = nodes.select("conv", "depth", "parent_conv", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    assert sorted(map(tuple, found.collect()), key=str) == _plain(paths)


def test_repeated_turns_null_turns_and_no_turns(spark):
    ship_library(spark)
    schema = "conv_id bigint, turn int, role string, text string"
    turns = spark.createDataFrame([(1, 1, "user", "b"), (1, None, "user", "a"), (1, 1, "user", "b")], schema)
    assert sorted((r.depth, r.n_convs) for r in prefix_trie(turns).nodes.collect()) == [(0, 1), (1, 1), (2, 1), (3, 1)]
    assert end_digests(prefix_trie(spark.createDataFrame([], schema))).count() == 0
