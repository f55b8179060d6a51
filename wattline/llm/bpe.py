"""BPE encoding and decoding of whole text columns with a pair occurrence index.

The distinct pre-tokens of a slice of a partition are laid out as one array of tokens. An
index maps every adjacent pair that can merge to all its positions; ranks are applied in
ascending order, each to all its positions at once, and the pairs that a merge creates join
the lists of their own ranks. A merge can only create pairs of higher rank, so one pass over
the ranks encodes every word exactly as merging it alone would.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.bytelevel import ByteLevelBpe, load_byte_level, pre_tokens, split_specials, text_slices

# Text that shares one pair index. Bounds a worker's memory; a longer text is a slice alone.
SLICE_BYTES = 4 << 20


def first_of_overlapping(at: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which of the pairs at sorted positions merge, if those that share a token merge from the left."""
    follows = np.zeros(len(at), bool)
    follows[1:] = right[at[:-1]] == at[1:]
    index = np.arange(len(at))
    return (index - np.maximum.accumulate(np.where(follows, 0, index))) % 2 == 0


def merge_words(model: ByteLevelBpe, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encodes the non-empty words ``data[bounds[i]:bounds[i + 1]]``.

    Returns all token ids in order, and the bounds of each word's ids among them.
    """
    n = len(data)
    tokens = model.byte_ids[data].astype(np.int64)
    left, right = np.arange(-1, n - 1), np.arange(1, n + 1)
    left[bounds[:-1]] = -1
    right[bounds[1:] - 1] = -1
    positions: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def enlist(at: np.ndarray) -> None:
        ranks = model.ranks(tokens[at], tokens[right[at]])
        found = ranks >= 0
        at, ranks = at[found], ranks[found]
        if not len(at):
            return
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        edges = [0, *cuts.tolist(), len(at)]
        for rank, a, b in zip(ranks[edges[:-1]].tolist(), edges, edges[1:], strict=False):
            if rank in positions:
                positions[rank].append(at[a:b])
            else:
                positions[rank] = [at[a:b]]
                heapq.heappush(active, rank)

    enlist(np.flatnonzero(right >= 0))
    while active:
        rank = heapq.heappop(active)
        lists = positions.pop(rank)
        at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
        first, second, merged = model.merges[rank].tolist()
        after = right[at]
        at = at[(tokens[at] == first) & (after >= 0) & (tokens[after] == second)]
        if first == second and len(at) > 1:
            at = np.sort(at)
            at = at[first_of_overlapping(at, right)]
        if not len(at):
            continue
        gone = right[at]
        after = right[gone]
        tokens[at] = merged
        tokens[gone] = -1
        right[at] = after
        linked = after >= 0
        left[after[linked]] = at[linked]
        before = left[at]
        touched = np.concatenate([before[before >= 0], at[linked]])
        enlist(touched if len(at) == 1 else np.unique(touched))
    kept = tokens >= 0
    return tokens[kept].astype(np.uint32), np.concatenate([[0], np.cumsum(kept)])[bounds]


def encode_slice(model: ByteLevelBpe, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of a run of texts, and the bounds of each text's ids among them."""
    pieces, owners, special = split_specials(texts, model.specials)
    found = pre_tokens(pieces, model.classes)
    ids, bounds = merge_words(model, found.word_bytes, found.word_bounds)
    codes, splits = found.codes, found.text_splits
    if (special >= 0).any():
        # A special string is one more word, whose only token is its id.
        which = np.flatnonzero(special >= 0)
        bounds = np.concatenate([bounds, len(ids) + 1 + np.arange(len(which))])
        ids = np.concatenate([ids, special[which].astype(np.uint32)])
        words = np.diff(splits)
        keep = np.repeat(special < 0, words)
        words[which] = 1
        new_splits = np.concatenate([[0], np.cumsum(words)])
        new_codes = np.empty(new_splits[-1], np.int64)
        own = np.repeat(special >= 0, words)
        new_codes[~own] = codes[keep]
        new_codes[own] = len(found.word_bounds) - 1 + np.arange(len(which))
        codes, splits = new_codes, new_splits
    lengths = np.diff(bounds)[codes]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    out = ids[np.repeat(bounds[:-1][codes] - ends[:-1], lengths) + np.arange(ends[-1])]
    piece_ends = ends[splits[1:]]
    last_piece = np.searchsorted(owners, np.arange(len(texts)), "right") - 1
    return out, np.concatenate([[0], piece_ends[last_piece]])


def _encoder(broadcast):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(1), SLICE_BYTES):
                ids, bounds = encode_slice(broadcast.value, texts)
                packed = pa.Array.from_buffers(pa.binary(), len(texts), [
                    None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                keys = batch.column(0).slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays([keys, packed, pa.array(np.diff(bounds), pa.int64())],
                                                 ["id", "token_ids", "n_tokens"])
    return encode


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encodes every whole text as the tokenizers library does without added tokens.

    Returns one row per input row: ``id_col``, ``token_ids`` (binary: the ids as
    little-endian unsigned 32-bit integers) and ``n_tokens``. A null or empty text has no
    tokens. Special strings inside a text become their own token. Repeated rows stay
    repeated; other columns, whatever their names, are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(load_byte_level(tokenizer_path))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(_encoder(model), f"id {kind}, token_ids binary, n_tokens bigint")
            .withColumnRenamed("id", id_col))


def decode_ids(token_bytes: list[bytes], packed: bytes) -> str:
    """The text of packed token ids. Ids outside the vocabulary add nothing; bytes that are
    no UTF-8 become U+FFFD."""
    known = len(token_bytes)
    ids = np.frombuffer(packed, "<u4")
    return b"".join([token_bytes[i] for i in ids.tolist() if i < known]).decode("utf-8", "replace")


def _decoder(broadcast):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_bytes = broadcast.value
            texts = [decode_ids(token_bytes, ids or b"") for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), batch.column(2)],
                                             ["id", "text", "n_tokens"])
    return decode


def decode_texts(tokens: DataFrame, tokenizer_path: str, id_col: str = "doc_id") -> DataFrame:
    """Turns the rows of ``encode_texts`` back into text: ``id_col``, ``text``, ``n_tokens``.

    Special tokens are kept as their strings. Null ``token_ids`` give an empty text.
    """
    token_bytes = tokens.sparkSession.sparkContext.broadcast(load_byte_level(tokenizer_path).token_bytes)
    rows = tokens.select(F.col(id_col).alias("id"), "token_ids", "n_tokens")
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(_decoder(token_bytes), f"id {kind}, text string, n_tokens bigint")
            .withColumnRenamed("id", id_col))
