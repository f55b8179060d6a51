"""The operators as jobs over a folder of tables: each takes (spark, data_dir).

``TOKENIZER_DIR`` names the folder of the tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import bpe, hosts, html_text, leaks, near_copies, neighbours, pieces, quality, search, token_counts, toxicity
from wattline.session import ship_library
from wattline.sources.tables import table_path

# Texts with at least this score count as labelled 1.
THRESHOLD = 0.3
URL_RULES = [hosts.Rule("allow", "org", "/"), hosts.Rule("block", "example.org", "/es/"),
             hosts.Rule("block", "example.org", "/en/1"), hosts.Rule("allow", "com", "/fr/"),
             hosts.Rule("block", "com", "/de/")]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder. The jobs run Python functions, so workers get the package too."""
    ship_library(spark)
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """The fold of a document, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labelled ones is held out to judge the scores."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(fold(4) != 2))
    return _scored(docs, fold(4) == 2, toxicity.toxicity_score(spark, model)("text"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labelled ones is held out to judge the scores."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = quality.fit_quality(docs, labels.filter(fold(5) != 0))
    return _scored(docs, fold(5) == 0, quality.quality_score(spark, model)("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(read(spark, data_dir, "pages"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks every page by rule or by the reputation of its host.

    A page's path names the id of the document it holds. The page is good if that document
    is labelled as of good quality and not toxic.
    """
    pages, labels = read(spark, data_dir, "pages"), read(spark, data_dir, "labels")
    good = labels.groupBy("doc_id").agg(F.min(F.least("quality", 1 - F.col("toxic"))).alias("good"))
    doc_id = F.regexp_extract(hosts.url_path(F.col("url")), r"^/[^/]*/(\d{1,18})", 1)
    outcomes = pages.select("url", doc_id.try_cast("bigint").alias("doc_id")).join(good, "doc_id").select("url", "good")
    return hosts.judge_urls(pages, outcomes, URL_RULES)


def token_counts_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 1,024 tokens."""
    counts = token_counts.count_tokens(read(spark, data_dir, "documents"), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes every document; returns checksums of the ids and of the decoded text."""
    tokens = bpe.encode_texts(read(spark, data_dir, "documents"), tokenizer_path())
    ids = F.sha2(F.col("token_ids"), 256)
    keyed = tokens.select(F.struct("doc_id", ids.alias("ids_sha256")).alias("document"), "token_ids", "n_tokens")
    decoded = bpe.decode_texts(keyed, tokenizer_path(), id_col="document")
    return decoded.select("document.doc_id", "n_tokens", "document.ids_sha256",
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def recoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document with a SentencePiece vocabulary and decodes it; returns checksums of both.

    ``agrees`` says whether the sentencepiece library encodes a document's words alike.
    """
    tokens = pieces.encode_pieces(read(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"), decode=True)
    return tokens.select("doc_id", "n_tokens", F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "agrees")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    return neighbours.nearest(read(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.near_copies(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found inside a document, with up to a fifth of its words edited."""
    return leaks.contained_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
