"""Chat formatting with a loss mask aligned to token offsets.

A conversation is rendered as one text: each turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``.
The text is encoded once; every token then has a span of bytes, and a binary search over
the sorted turn spans tells which tokens belong to turns that training should learn from.
The three marks are tokens of their own, so no token reaches over the edge of a turn.

A mark inside a role or text would read as a real one. Every ``<|`` there therefore gets a
backslash after ``<`` (and one more if backslashes stand there already), which reading
takes away again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.bpe import SLICE_BYTES, encode_slice
from wattline.llm.bytelevel import ByteLevelBpe, load_byte_level, text_slices

START, SEPARATOR, END = MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
_TURNS = "array<struct<turn:bigint,role:string,text:string>>"


def escape(text: str) -> str:
    """The text with no mark left in it."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def with_marks(model: ByteLevelBpe) -> ByteLevelBpe:
    """The tokenizer with the three turn marks as further special tokens."""
    size = len(model.token_bytes)
    new = [m for m in MARKS if m not in model.specials]
    return replace(model, token_bytes=model.token_bytes + [m.encode() for m in new],
                   specials=model.specials | {m: size + i for i, m in enumerate(new)})


def render(turns: list[dict], learn_role: str) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and the byte spans of the texts to learn from."""
    parts, spans, at = [], [], 0
    for turn in turns:
        head = START + escape(turn["role"] or "") + SEPARATOR
        text = escape(turn["text"] or "")
        first = at + len(head.encode())
        at = first + len(text.encode())
        if turn["role"] == learn_role:
            spans.append((first, at))
        at += len(END)
        parts += [head, text, END]
    return "".join(parts), spans


def tokens_in_spans(token_ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie in one of the sorted, disjoint spans. Tokens cover the text without gaps."""
    starts = np.concatenate([[0], token_ends[:-1]]) if len(token_ends) else token_ends
    if not len(spans):
        return np.zeros(len(token_ends), bool)
    at = np.searchsorted(spans[:, 0], starts, "right") - 1
    return (at >= 0) & (starts < spans[at, 1])


def _formatter(broadcast, learn_role: str):
    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast.value
        sizes = np.array([len(t) for t in model.token_bytes])
        for batch in batches:
            done = 0
            rendered = [render(turns or [], learn_role) for turns in batch.column(1).to_pylist()]
            for texts in text_slices(pa.array([text for text, _ in rendered], pa.string()), SLICE_BYTES):
                ids, bounds = encode_slice(model, texts)
                masks = []
                for i in range(len(texts)):
                    own = ids[bounds[i]:bounds[i + 1]]
                    spans = np.array([s for s in rendered[done + i][1] if s[1] > s[0]], np.int64).reshape(-1, 2)
                    masks.append(tokens_in_spans(np.cumsum(sizes[own]), spans).astype(np.uint8).tobytes())
                packed = [ids[a:b].astype("<u4").tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), texts.cast(pa.string()),
                     pa.array(packed, pa.binary()), pa.array(masks, pa.binary())],
                    ["conv_id", "text", "token_ids", "loss_mask"])
                done += len(texts)
    return form


def format_chats(rows: DataFrame, tokenizer_path: str, learn_role: str = "assistant") -> DataFrame:
    """Formats conversations given as one row per turn: ``conv_id``, ``turn``, ``role``, ``text``.

    Returns one row per conversation: ``conv_id``, ``text`` (as rendered), ``token_ids``
    (binary: little-endian unsigned 32-bit integers; the marks follow the vocabulary) and
    ``loss_mask`` (binary: one byte per token, 1 on the tokens of ``learn_role`` texts).

    Turns stand by ``turn``, ties by role and then text; repeated rows are repeated turns. A
    null role or text counts as empty, a null ``turn`` comes first, and rows with a null
    ``conv_id`` form one conversation. Other columns are not read. A conversation is one
    output text, so its turns meet in one task.
    """
    model = rows.sparkSession.sparkContext.broadcast(with_marks(load_byte_level(tokenizer_path)))
    turn = F.struct(F.col("turn").cast("bigint").alias("turn"), F.col("role").cast("string").alias("role"),
                    F.col("text").cast("string").alias("text"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).cast(_TURNS).alias("turns"))
            .mapInArrow(_formatter(model, learn_role),
                        f"conv_id {kind}, text string, token_ids binary, loss_mask binary"))


def read_turns(text: Column) -> Column:
    """The turns of a rendered conversation, unescaped: an array of (role, text)."""
    pieces = F.filter(F.split(text, re.escape(END)), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        _unescaped(F.substring_index(F.substr(p, F.lit(len(START) + 1)), SEPARATOR, 1)).alias("role"),
        _unescaped(F.substr(p, F.instr(p, SEPARATOR) + len(SEPARATOR))).alias("text")))


def masked_texts(token_bytes: list[bytes], token_ids: bytes, loss_mask: bytes) -> list[str]:
    """The texts that the mask covers, unescaped; one for each run of masked tokens."""
    mask = np.frombuffer(loss_mask, np.uint8).astype(np.int8)
    edges = np.flatnonzero(np.diff(mask, prepend=0, append=0)).reshape(-1, 2)
    ids = np.frombuffer(token_ids, "<u4").tolist()
    return [unescape(b"".join([token_bytes[i] for i in ids[a:b]]).decode("utf-8", "replace")) for a, b in edges]


def _loss_reader(broadcast):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
            texts = [masked_texts(broadcast.value, ids, mask) for ids, mask in pairs]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.list_(pa.string()))],
                ["conv_id", "text", "loss_texts"])
    return read


def read_loss_texts(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """What the loss mask of ``format_chats`` covers, read back from the tokens.

    Returns ``conv_id``, ``text`` and ``loss_texts``, an array with every learned text that
    is not empty, in order.
    """
    token_bytes = formatted.sparkSession.sparkContext.broadcast(with_marks(load_byte_level(tokenizer_path)).token_bytes)
    rows = formatted.select("conv_id", "text", "token_ids", "loss_mask")
    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(_loss_reader(token_bytes), f"conv_id {kind}, text string, loss_texts array<string>")


def chat_digests(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Checksums of formatted conversations, to compare two runs or to prove a round trip.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text, newline of each
    turn), ``loss_chars`` and ``loss_sha256`` of all learned text, and ``formatted_chars``.
    """
    read = read_loss_texts(formatted, tokenizer_path).withColumn("turns", read_turns(F.col("text")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("loss_texts", "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"))
