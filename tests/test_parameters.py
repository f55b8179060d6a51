"""Parameter overrides and the upgrade-log merge, on rows built here."""

from __future__ import annotations

from conftest import utc
from wattline.operators.firmware import merge_upgrade_log
from wattline.operators.parameters import effective_params

FIELDS = ("para_name string, unit string, default_value string, min_value string, max_value string, "
          "editable boolean, group_name string, remark string")


def test_customer_over_country_over_template(spark):
    template = spark.createDataFrame(
        [("HX", "P1", "int", "power", "W", "100", "0", "500", True, "g", None),
         ("HX", "P2", "bool", "mode", None, "true", None, None, True, "g", None)],
        "device_type string, para_code string, data_type string, " + FIELDS)
    country = spark.createDataFrame([("HX", "P1", "DE", None, None, "200", None, None, None, None, None)],
                                    "device_type string, para_code string, country_code string, " + FIELDS)
    customer = spark.createDataFrame([("HX", "P1", 7, None, None, "abc", None, None, None, None, None)],
                                     "device_type string, para_code string, user_id bigint, " + FIELDS)
    targets = spark.createDataFrame([(1, "HX", "DE", 7), (2, "HX", "DE", 8), (3, "HX", "FR", None)],
                                    "device_id bigint, device_type string, country_code string, user_id bigint")
    out = {(r.device_id, r.para_code): r for r in effective_params(targets, template, country, customer).collect()}
    assert (out[(1, "P1")].default_value, out[(1, "P1")].typed_value) == ("abc", None)
    assert (out[(2, "P1")].default_value, out[(2, "P1")].typed_value, out[(2, "P1")].unit) == ("200", "200", "W")
    assert out[(3, "P1")].default_value == "100" and out[(3, "P2")].typed_value == "true"


def test_upgrade_log_last_change_wins(spark):
    cols = "id bigint, device_id bigint, status string, updated_at timestamp"
    log = spark.createDataFrame([(1, 10, "pending", utc(2026, 1, 1)), (2, 11, "pending", utc(2026, 1, 1))], cols)
    changes = spark.createDataFrame(
        [(1, 10, "downloading", None, utc(2026, 1, 2), 1), (1, 10, "success", None, utc(2026, 1, 3), 2),
         (2, 11, "exploded", None, utc(2026, 1, 3), 3)],
        cols + ", changed_at timestamp, seq bigint")
    out = {r.id: (r.status, r.updated_at) for r in merge_upgrade_log(log, changes).collect()}
    assert out[1][0] == "success" and out[1][1].day == 3
    assert out[2][0] == "pending"
