"""Parameter templates with country and customer overrides.

A device's effective setting for a parameter starts from the template of its
device type; a country row overrides it, and a customer row overrides the
country, field by field (a null field in an override keeps the value below).
Values are stored as text and tagged with a data type; ``typed_value`` casts
them with ``try_cast``, so a malformed value becomes null instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields an override may change, and the Spark type behind each data-type tag.
OVERRIDABLE = ("para_name", "unit", "default_value", "min_value", "max_value", "editable",
               "group_name", "remark")
DATA_TYPES = {"int": "bigint", "float": "double", "string": "string", "bool": "boolean"}


def effective_params(targets: DataFrame, template: DataFrame, country: DataFrame,
                     customer: DataFrame) -> DataFrame:
    """One row per (device_id, para_code) with the overridden fields.

    ``targets`` holds ``device_id, device_type, country_code, user_id``; the
    caller supplies type and country, which the device registry lacks.
    """
    base = targets.join(template, "device_type")
    c = country.select("device_type", "para_code", "country_code",
                       *[F.col(f).alias(f"_c_{f}") for f in OVERRIDABLE])
    u = customer.select("device_type", "para_code", "user_id",
                        *[F.col(f).alias(f"_u_{f}") for f in OVERRIDABLE])
    rows = (base.join(c, ["device_type", "para_code", "country_code"], "left")
            .join(u, ["device_type", "para_code", "user_id"], "left"))
    fields = {f: F.coalesce(F.col(f"_u_{f}"), F.col(f"_c_{f}"), F.col(f)) for f in OVERRIDABLE}
    out = rows.select("device_id", "device_type", "para_code", "data_type",
                      *[v.alias(k) for k, v in fields.items()])
    tag = F.col("data_type")
    typed = F.coalesce(*[F.when(tag == t, F.struct(F.expr(f"try_cast(default_value AS {s})")
                                                    .cast("string").alias("v")))
                         for t, s in DATA_TYPES.items()])
    return out.withColumn("typed_value", typed["v"])


# A decimal number as a command spells it, without blanks around it.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def number_parts(text: Column) -> Column:
    """What a decimal number says, however it is spelled: its sign, its digits without zeros around
    them, and the place of the decimal point before them. Zero has no digits, place or sign."""
    whole, fraction, exponent = (F.regexp_extract(F.lower(text), r"^[+-]?([0-9]*)[.]?([0-9]*)(?:e([+-]?[0-9]+))?", i) for i in (1, 2, 3))
    led = F.regexp_replace(F.concat(whole, fraction), "^0+", "")
    digits = F.regexp_replace(led, "0+$", "")
    place = (F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("decimal(38, 0)"))
             + F.length(led) - F.length(fraction))
    return F.when(digits == "", F.struct(F.lit(False).alias("minus"), digits.alias("digits"), F.lit(0).cast("decimal(38, 0)").alias("place"))) \
        .otherwise(F.struct(text.startswith("-").alias("minus"), digits.alias("digits"), place.cast("decimal(38, 0)").alias("place")))


def setting_drift(settled: DataFrame, params: DataFrame) -> DataFrame:
    """Each setting's last confirmed command against the value the device reports.

    ``params`` holds the latest document per device; settings are the keys of its object
    ``para``. Outcomes: 'no_report' (no document since the confirmation), 'missing', 'applied'
    and 'differs'. A reported JSON number equals any spelling of it, whatever its size.
    """
    confirmed = settled.filter((F.col("status") == "success") & F.col("confirmed_at").isNotNull())
    last = confirmed.groupBy("device_id", "para_name").agg(
        F.max(F.struct("confirmed_at", "id", "para_value")).alias("_last"))
    documents = params.select("device_id", "updated_at", F.expr(
        "try_variant_get(try_parse_json(para), '$.para', 'map<string, variant>')").alias("_settings"))
    rows = last.join(documents, "device_id", "left").withColumn("_value", F.expr("try_element_at(_settings, para_name)"))
    kind = F.expr("schema_of_variant(_value)")
    reported = (F.when(kind == "VOID", F.lit(None).cast("string"))
                .when(kind == "STRING", F.expr("try_variant_get(_value, '$', 'string')"))
                .otherwise(F.expr("to_json(_value)")))
    rows = rows.select("device_id", "para_name", F.col("_last.id").alias("command_id"),
                       F.col("_last.para_value").alias("expected"), reported.alias("reported"),
                       kind.rlike("^(BIGINT|FLOAT|DOUBLE|DECIMAL)").alias("_number"),
                       (F.col("updated_at") >= F.col("_last.confirmed_at")).alias("_since"))
    same_number = (F.col("_number") & F.col("expected").rlike(DECIMAL_PATTERN)
                   & (number_parts(F.col("expected")) == number_parts(F.col("reported"))))
    applied = (F.col("reported") == F.col("expected")) | same_number
    outcome = (F.when(~F.coalesce("_since", F.lit(False)), F.lit("no_report"))
               .when(F.col("reported").isNull(), F.lit("missing"))
               .when(applied, F.lit("applied")).otherwise(F.lit("differs")))
    return rows.withColumn("outcome", outcome).drop("_number", "_since")
