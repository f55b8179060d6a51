"""Token counts of whole texts without encoding the words that are one token anyway.

Each vocabulary string is encoded alone once, beforehand. Those that come out as a single
token are proven: a pre-token equal to one of them counts as one token without any merging.
Only the other distinct pre-tokens of a slice are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.bpe import SLICE_BYTES, merge_words
from wattline.llm.bytelevel import ByteLevelBpe, load_byte_level, pre_tokens, split_specials, text_slices
from wattline.llm.words import span_hashes


def whole_tokens(model: ByteLevelBpe) -> np.ndarray:
    """Sorted hashes of the vocabulary strings that encode alone as one token."""
    strings = [t for i, t in enumerate(model.token_bytes) if t and i not in model.specials.values()]
    data = np.frombuffer(b"".join(strings), np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in strings])])
    _, ids = merge_words(model, data, bounds)
    return np.sort(span_hashes(data, bounds[:-1], bounds[1:])[np.diff(ids) == 1])


def count_slice(model: ByteLevelBpe, whole: np.ndarray, texts: pa.Array) -> np.ndarray:
    """The number of tokens of each text."""
    pieces, owners, special = split_specials(texts, model.specials)
    found = pre_tokens(pieces, model.classes)
    counts = np.ones(len(found.word_hashes), np.int64)
    at = np.minimum(np.searchsorted(whole, found.word_hashes), len(whole) - 1)
    rest = np.flatnonzero(whole[at] != found.word_hashes)
    starts, lengths = found.word_bounds[rest], np.diff(found.word_bounds)[rest]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    data = found.word_bytes[np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])]
    counts[rest] = np.diff(merge_words(model, data, bounds)[1])
    ends = np.concatenate([[0], np.cumsum(counts[found.codes])])[found.text_splits]
    of_piece = np.where(special >= 0, 1, np.diff(ends))
    return np.bincount(owners, of_piece, len(texts)).astype(np.int64)


def _counter(broadcast):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, whole = broadcast.value
        for batch in batches:
            counts = [count_slice(model, whole, texts) for texts in text_slices(batch.column(1), SLICE_BYTES)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))],
                ["id", "n_bytes", "n_tokens"])
    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Counts the tokens of every whole text, as the tokenizers library does without added tokens.

    Returns one row per input row: ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens``. A null
    or empty text has 0 of both. A special string inside a text is one token. Repeated rows
    stay repeated; other columns, whatever their names, are not read.
    """
    model = load_byte_level(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast((model, whole_tokens(model)))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"),
                       F.octet_length(text).cast("bigint").alias("n_bytes"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(_counter(shared), f"id {kind}, n_bytes bigint, n_tokens bigint")
            .withColumnRenamed("id", id_col))
