"""Encoding and decoding with merge-type SentencePiece vocabularies.

A text begins as its characters. Adjacent symbols that together spell a piece stand in an
agenda, ordered by the score of that piece and then from the left; the best pair merges, and
the pairs it forms with its neighbours join the agenda, until none is left.

The agenda runs over all distinct words of a slice of texts at once. A word ends between two
characters that stand side by side in no piece, so no merge can cross its end. All pairs of one
score merge together. Where that could differ from merging them one by one, because the first
merge forms a pair of a better or equal score, the word is encoded again with an agenda of its own.
"""

from __future__ import annotations

import codecs
import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.bpe import first_of_overlapping
from wattline.llm.bytelevel import code_points, distinct_words, text_slices

# Text encoded at once. Bounds a worker's memory; a longer text is a slice alone.
SLICE_BYTES = 8 << 20
# How a vocabulary writes a space.
SPACE = "▁"
UNKNOWN = " ⁇ "
_PROBES = ["", " ", "  a  b ", "Ａﬁ é ½", "a\tb\r\nc d", "<s></s><unk><0x41>", "▁x ▁", "1234 " * 3, "\U0001f9ff\x00z"]


@dataclass
class PieceModel:
    """A vocabulary whose pieces write spaces as such. A few MB, whatever the corpus."""
    piece_bytes: list[bytes]
    byte_ids: np.ndarray
    byte_pieces: np.ndarray
    character_ids: np.ndarray = field(repr=False)
    adjacent: np.ndarray = field(repr=False)
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_merged: np.ndarray
    end_id: int

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each pair of symbols spells a piece, and where the pair stands in the tables."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return self.pair_keys[at] == keys, at

    @cached_property
    def pairs(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.pair_keys.tolist(), zip(self.pair_ranks.tolist(), self.pair_merged.tolist(), strict=True), strict=True))


def load_pieces(path: str) -> PieceModel:
    """Reads a SentencePiece model of merge type with byte fallback.

    Raises ValueError if the model is of another kind: if its pieces hold characters that are no
    pieces, or if the library encodes single pieces and odd texts differently.
    """
    library = _library(path)
    kinds = [(library.is_byte(i), library.is_control(i) or library.is_unknown(i)) for i in range(library.get_piece_size())]
    texts = [library.id_to_piece(i) for i in range(len(kinds))]
    byte_ids = np.full(256, -1)
    for i, (is_byte, _) in enumerate(kinds):
        if is_byte:
            byte_ids[int(texts[i][1:-1], 16)] = i
    ids = {t.replace(SPACE, " "): i for i, t in enumerate(texts) if not any(kinds[i])}
    character_ids = np.full(0x110000, -1, np.int32)
    adjacent = np.zeros(1 << 16, bool)
    pairs = []
    for piece, i in ids.items():
        if len(piece) == 1:
            character_ids[ord(piece)] = i
        spelled = np.frombuffer(piece.encode(), np.uint8).astype(np.int64)
        adjacent[spelled[:-1] << 8 | spelled[1:]] = True
        halves = ((ids.get(piece[:k]), ids.get(piece[k:])) for k in range(1, len(piece)))
        pairs += [(a << 32 | b, -library.get_score(i), i) for a, b in halves if a is not None and b is not None]
    if (byte_ids < 0).any() or not pairs or any(character_ids[ord(c)] < 0 for c in set(chain.from_iterable(ids))):
        raise ValueError(f"{path} is no merge-type SentencePiece model with byte fallback")
    pairs.sort()
    keys, scores, merged = zip(*pairs, strict=True)
    piece_bytes = [b"" if control else t.replace(SPACE, " ").encode() for t, (_, control) in zip(texts, kinds, strict=True)]
    piece_bytes[library.unk_id()] = UNKNOWN.encode()
    for byte, i in enumerate(byte_ids.tolist()):
        piece_bytes[i] = bytes([byte])
    model = PieceModel(piece_bytes, byte_ids, np.array([k[0] for k in kinds]), character_ids, adjacent, np.array(keys),
                       np.unique(scores, return_inverse=True)[1], np.array(merged), library.eos_id())
    probes = _PROBES + [t.replace(SPACE, " ") for t in texts[::16]]
    found, bounds, _ = encode_slice(model, pa.array(probes))
    if not _agree(library.encode(probes, add_eos=True), found, bounds).all():
        raise ValueError(f"{path} normalizes texts or scores pieces in a way that merges don't follow")
    return model


def _library(path: str):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=path)


def _agree(expected: list[list[int]], ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each run of ids is the expected one."""
    edges = np.concatenate([[0], np.cumsum([len(e) for e in expected])]).astype(np.int64)
    every = np.fromiter(chain.from_iterable(expected), np.int64, edges[-1])
    if np.array_equal(edges, bounds) and np.array_equal(every, ids):
        return np.ones(len(expected), bool)
    return np.array([np.array_equal(every[edges[i]:edges[i + 1]], ids[bounds[i]:bounds[i + 1]]) for i in range(len(expected))])


def merge_word(model: PieceModel, symbols: list[int]) -> list[int]:
    """Encodes one word with an agenda of its own pairs: best score first, then from the left."""
    n = len(symbols)
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    agenda: list[tuple[int, int, int, int]] = []

    def add(i: int) -> None:
        if i >= 0 and right[i] < n:
            key = symbols[i] << 32 | symbols[right[i]]
            if key in model.pairs:
                rank, merged = model.pairs[key]
                heapq.heappush(agenda, (rank, i, key, merged))

    for i in range(n):
        add(i)
    while agenda:
        _, i, key, merged = heapq.heappop(agenda)
        gone = right[i]
        if gone >= n or symbols[i] < 0 or symbols[i] << 32 | symbols[gone] != key:
            continue
        symbols[i], symbols[gone] = merged, -1
        right[i] = right[gone]
        if right[i] < n:
            left[right[i]] = i
        add(left[i])
        add(i)
    return [s for s in symbols if s >= 0]


def _symbols(model: PieceModel, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the characters of words, and each word's bounds; unknown characters become bytes."""
    leads = (data & 0xC0) != 0x80
    at = np.flatnonzero(leads)
    points = data[at].astype(np.uint32)
    high = points >= 0x80
    points[high] = code_points(data, at[high])
    ids = model.character_ids[points].astype(np.int64)
    unknown = np.repeat(ids < 0, np.diff(np.append(at, len(data))))
    symbols = np.full(len(data), -1)
    symbols[at] = ids
    symbols[unknown] = model.byte_ids[data[unknown]]
    kept = symbols >= 0
    return symbols[kept], np.concatenate([[0], np.cumsum(kept)])[bounds]


def merge_words(model: PieceModel, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encodes the non-empty words ``data[bounds[i]:bounds[i + 1]]``.

    Returns all token ids in order, and the bounds of each word's ids among them.
    """
    symbols, bounds = _symbols(model, data, bounds)
    first, n = symbols.copy(), len(symbols)
    left, right = np.arange(-1, n - 1), np.arange(1, n + 1)
    left[bounds[:-1]] = -1
    right[bounds[1:] - 1] = -1
    positions: dict[int, list[np.ndarray]] = {}
    agenda: list[int] = []
    alone: set[int] = set()

    def enlist(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found, where = model.find(symbols[at], symbols[right[at]])
        at, ranks = at[found], model.pair_ranks[where[found]]
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        edges = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(at)]
        for rank, a, b in zip(ranks[edges[:-1]].tolist() if len(at) else [], edges, edges[1:], strict=False):
            if rank in positions:
                positions[rank].append(at[a:b])
            else:
                positions[rank] = [at[a:b]]
                heapq.heappush(agenda, rank)
        return at, ranks

    enlist(np.flatnonzero(right >= 0))
    while agenda:
        rank = heapq.heappop(agenda)
        lists = positions.pop(rank)
        at = np.unique(np.concatenate(lists)) if len(lists) > 1 else np.sort(lists[0])
        at = at[(symbols[at] >= 0) & (right[at] >= 0)]
        found, where = model.find(symbols[at], symbols[right[at]])
        found &= model.pair_ranks[where] == rank
        at, merged = at[found], model.pair_merged[where[found]]
        if len(at) > 1:
            kept = first_of_overlapping(at, right)
            at, merged = at[kept], merged[kept]
        if not len(at):
            continue
        gone = right[at]
        after = right[gone]
        # A merge beside the next one forms a pair for a moment only.
        beside = np.flatnonzero(after[:-1] == at[1:])
        passing, where = model.find(merged[beside], symbols[at[beside + 1]])
        early = at[beside[passing & (model.pair_ranks[where] <= rank)]]
        symbols[at], symbols[gone] = merged, -1
        right[at] = after
        linked = after >= 0
        left[after[linked]] = at[linked]
        before = left[at]
        new, ranks = enlist(np.unique(np.concatenate([before[before >= 0], at[linked]])))
        early = np.concatenate([early, new[ranks <= rank]])
        if len(early) and len(at) > 1:
            words, merges = np.unique(np.searchsorted(bounds, at, "right"), return_counts=True)
            alone.update(np.intersect1d(np.searchsorted(bounds, early, "right"), words[merges > 1]).tolist())
    for word in alone:
        a, b = bounds[word - 1], bounds[word]
        ids = merge_word(model, first[a:b].tolist())
        symbols[a:b] = -1
        symbols[a:a + len(ids)] = ids
    kept = symbols >= 0
    return symbols[kept], np.concatenate([[0], np.cumsum(kept)])[bounds]


def _known_words(library, data: np.ndarray, edges: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether the library gives each word the same ids. A line feed, which joins with nothing, leads each."""
    words = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data))
    lead, empty = pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string())
    led = pc.binary_join_element_wise(lead, words, empty).to_pylist()
    skipped = len(library.encode("\n"))
    return _agree([e[skipped:] for e in library.encode(led, num_threads=1)], ids, bounds)


def encode_slice(model: PieceModel, texts: pa.Array, library=None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids of a run of texts, each closed by the end id, and the bounds of each text's ids.

    The third result says for each text whether ``library``, if given, encodes all of its words so.
    """
    def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        starts = np.zeros(len(data) + 1, bool)
        starts[1:-1] = ((data[1:] & 0xC0) != 0x80) & ~model.adjacent[data[:-1].astype(np.int64) << 8 | data[1:]]
        starts[bounds] = True
        return np.flatnonzero(starts[:-1])

    texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE, " ")
    empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    texts = pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(space, texts, empty))
    found = distinct_words(texts, word_starts)
    ids, bounds = merge_words(model, found.word_bytes, found.word_bounds)
    lengths = np.diff(bounds)[found.codes]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    out = ids[np.repeat(bounds[:-1][found.codes] - ends[:-1], lengths) + np.arange(ends[-1])]
    agrees = np.ones(len(texts), bool)
    if library and len(ids):
        other = np.concatenate([[0], np.cumsum(~_known_words(library, found.word_bytes, found.word_bounds, ids, bounds)[found.codes])])
        agrees = np.diff(other[found.text_splits]) == 0
    bounds = ends[found.text_splits]
    return np.insert(out, bounds[1:], model.end_id), bounds + np.arange(len(bounds)), agrees


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


def decode_ids(model: PieceModel, ids: np.ndarray) -> str:
    """The text of a row of ids, without the space that encoding puts before it.

    Ids outside the vocabulary add nothing; each byte that is no UTF-8 becomes U+FFFD.
    """
    codecs.register_error("each_byte", _each_byte)
    known = ids[(ids >= 0) & (ids < len(model.piece_bytes))].tolist()
    pieces = [model.piece_bytes[i] for i in known]
    first = next((i for i, p in zip(known, pieces, strict=True) if p), None)
    text = b"".join(pieces)
    opened = first is not None and not model.byte_pieces[first] and text[:1] == b" " and text[:5] != UNKNOWN.encode()
    return text[opened:].decode("utf-8", "each_byte")


def _coder(broadcast, file: str | None, decode: bool):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast.value
        library = _library(SparkFiles.get(file)) if file else None
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column(1), SLICE_BYTES):
                ids, bounds, agrees = encode_slice(model, texts, library)
                columns = [batch.column(0).slice(done, len(texts)),
                           pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),
                           pa.array(np.diff(bounds), pa.int64())]
                names = ["id", "token_ids", "n_tokens"]
                done += len(texts)
                if library:
                    columns.append(pa.array(agrees))
                    names.append("agrees")
                if decode:
                    columns.append(pa.array([decode_ids(model, ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.string()))
                    names.append("decoded")
                yield pa.RecordBatch.from_arrays(columns, names)
    return code


def encode_pieces(docs: DataFrame, model_path: str, check: bool = True, decode: bool = False,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes every whole text as the sentencepiece library does with an end id and no sampling.

    Returns one row per input row: ``id_col``, ``token_ids`` (array of int) and ``n_tokens``. With
    ``check``, the library also encodes the distinct words of every Arrow batch, and ``agrees`` says
    whether all words of a text got the same ids. With ``decode``, ``decoded`` is the text read back from the ids. A null or empty
    text has the end id alone. Repeated rows stay repeated; other columns, whatever their names,
    are not read.
    """
    spark: SparkSession = docs.sparkSession
    model = spark.sparkContext.broadcast(load_pieces(model_path))
    if check:
        spark.sparkContext.addFile(model_path)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, token_ids array<int>, n_tokens bigint" + ", agrees boolean" * check + ", decoded string" * decode
    name = model_path.replace("\\", "/").rsplit("/", 1)[-1] if check else None
    return rows.mapInArrow(_coder(model, name, decode), schema).withColumnRenamed("id", id_col)


def _reader(broadcast):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode_ids(broadcast.value, np.array(ids or [], np.int64)) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])
    return read


def decode_pieces(tokens: DataFrame, model_path: str, id_col: str = "doc_id") -> DataFrame:
    """Turns ``token_ids`` back into text: ``id_col``, ``text``. Null ids give an empty text."""
    model = tokens.sparkSession.sparkContext.broadcast(load_pieces(model_path))
    rows = tokens.select(F.col(id_col).alias("id"), "token_ids")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_reader(model), f"id {kind}, text string").withColumnRenamed("id", id_col)
