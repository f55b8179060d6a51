"""Turns raw documents into tokens for training, in five stages.

Each stage takes (spark, docs, data_dir) and returns a table that is written before the next
stage reads it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import bpe, leaks, near_copies, quality, toxicity
from wattline.llm.jobs import THRESHOLD, read, tokenizer_path
from wattline.session import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents that the toxicity classifier doesn't reject."""
    model = toxicity.fit_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return docs.filter(toxicity.toxicity_score(spark, model)("text") < THRESHOLD)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents that the quality classifier accepts. Its word vectors come from all of them."""
    model = quality.fit_quality(docs, read(spark, data_dir, "labels"))
    return docs.filter(quality.quality_score(spark, model)("text") >= THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: the one with the least id.

    Rows are told apart by id and text, so different texts under one id, or without an id, are judged
    each on its own. A row that repeats both stays once.
    """
    rows = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text")))
    groups = near_copies.near_copies(rows, id_col="_row")
    copies = groups.filter("_row <> component_id").select("_row").distinct()
    return rows.join(copies, "_row", "left_anti").dropDuplicates(["_row"]).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the documents that contain no benchmark item."""
    find = leaks.leak_finder(spark, read(spark, data_dir, "benchmark"))
    return docs.filter(F.size(find(F.col("text"))) == 0)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.encode_texts(docs, tokenizer_path())


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor), ("near copies", drop_copies),
          ("benchmark leaks", drop_leaks), ("encoding", encode)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents, writing each result to the shared scratch folder."""
    docs, folder = read(spark, data_dir, "documents"), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
