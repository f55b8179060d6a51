"""Session settings for jobs."""

from __future__ import annotations

from wattline.session import prepare_session


def test_tasks_read_few_bytes_unless_the_session_says_otherwise(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        spark.conf.unset(key)
        assert prepare_session(spark).conf.get(key) == "32m"
        spark.conf.set(key, "16m")
        assert prepare_session(spark).conf.get(key) == "16m"
    finally:
        spark.conf.set(key, before)
