"""The corpus pipeline on tables with nulls, repeated rows and repeated ids."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from wattline.llm.jobs import read
from wattline.session import saved


def test_stages_keep_columns_and_drop_only_whole_rows(spark, odd_dir):
    docs = read(spark, odd_dir, "documents")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = saved(stage(spark, docs, odd_dir))
        assert kept.columns == docs.columns, name
        assert kept.exceptAll(docs).count() == 0, name
        assert before * 0.3 < kept.count() <= before, name
    tokens = corpus_pipeline.encode(spark, docs, odd_dir)
    assert tokens.count() == before


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    one, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "pq")
    rows = [(5, one), (5, other), (7, other + " end"), (9, one + " end"), (9, one + " end"), (None, "no id"), (None, "none"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("lang", F.lit("en"))
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert sorted(map(str, (tuple(r)[:2] for r in kept.collect()))) == sorted(map(str, [rows[0], rows[1], *rows[5:]]))
    assert corpus_pipeline.drop_copies(spark, docs.limit(0), "").count() == 0
