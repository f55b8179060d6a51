"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that a classifier is fitted on at most: about 0.2 MB of ids, which every task may hold.
MAX_ROWS = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int = MAX_ROWS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The texts of at most ``max_rows`` labelled documents, as ``text`` and ``label`` (0 or 1).

    The documents are those whose ids hash lowest, so a larger table gives a fresh random
    sample and the same table always the same one. A document labelled twice takes its
    higher label; null ids and labels take no part.
    """
    chosen = (labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("sample_id")).agg(F.max(F.col(label_col).cast("int")).alias("label"))
              .orderBy(F.xxhash64("sample_id"), "sample_id").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("sample_id"), F.col(text_col).cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "sample_id").select("sample_id", "text", "label")
