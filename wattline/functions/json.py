"""Expressions over JSON message bodies.

Bodies are parsed once into a VARIANT. The keys a rule needs are then read
with whole-struct casts in one projection (:func:`with_fields`): one cast to
longs and, where a rule must tell absent from null or from unusable, one to
variants. Only the keys whose JSON type matters get a type name. This keeps
each message's work to a handful of calls and the generated code small.

The per-key rules are composed as Spark SQL expression text (:class:`Field`)
and turned into columns once per output column, which keeps building a plan
with dozens of rules cheap.

Three cases are kept apart on purpose: a key that is absent, a key whose value
is JSON null, and a value that does not convert.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _alone(payload: Column) -> Column:
    """Whether an object in the text surely ends with it, as its first closing brace is its last character."""
    return F.startswith(payload, F.lit("{")) & (F.instr(payload, "}") == F.length(payload))


def _parsed(payload: Column) -> Column:
    """The payload parsed as it is, or as the first of two entries of a list; the second is a hash of it."""
    listed = F.concat(F.lit("["), payload, F.lit(","), F.xxhash64(payload).cast("string"), F.lit("]"))
    return F.try_parse_json(F.when(_alone(payload), payload).otherwise(listed))


def _only_object(parsed: Column, payload: Column) -> Column:
    single = ((F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(payload))
              & F.try_variant_get(parsed, "$[2]", "variant").isNull())
    return F.when(_alone(payload), parsed).when(
        payload.rlike(r"^\s*\{") & single, F.try_variant_get(parsed, "$[0]", "variant"))


def parse_object(payload: Column) -> Column:
    """The body as a VARIANT when it is exactly one JSON object with no repeated key.

    ``try_parse_json`` already rejects malformed text and repeated keys at any
    depth, but stops after the first value. Unless nothing can follow the object, the body is
    therefore parsed as the first of two entries of a list; anything after the object moves or
    removes the second, a hash of the body. The first non-blank character tells an object from any other value.
    """
    return _only_object(_parsed(payload), payload)


def with_object(df: DataFrame, payload: Column, name: str) -> DataFrame:
    """Adds :func:`parse_object` of ``payload``. What is parsed is a column of its own, so each text is
    parsed once, not at every use of the result."""
    return (df.withColumn("_parsed", _parsed(payload))
            .withColumn(name, _only_object(F.col("_parsed"), payload)).drop("_parsed"))


def _struct_type(keys: list[str], spark_type: str) -> str:
    return "struct<" + ", ".join(f"`{k}`: {spark_type}" for k in keys) + ">"


def with_fields(df: DataFrame, keys: list[str], typed: tuple[str, ...] = (), raw: bool = False,
                numeric: tuple[str, ...] = (), body: str = "body") -> DataFrame:
    """Adds ``_L`` (each key in ``numeric`` as a long); with ``raw`` also ``_V`` (as a variant)
    and, per key in ``typed``, ``_k_<key>`` (its JSON type).

    A value converts to a long as a device reading should: a JSON integer is
    itself, a fraction truncates toward zero, booleans give 1 and 0, and a
    string of an optional sign and digits (blanks around allowed) gives its
    value. Anything else gives null, at a cost for text, so only keys that hold numbers belong in ``numeric``.
    """
    b = F.col(body)
    cols = {}
    if numeric:
        cols["_L"] = F.try_variant_get(b, "$", _struct_type(list(numeric), "bigint"))
    if raw or typed:
        cols["_V"] = F.try_variant_get(b, "$", _struct_type(keys, "variant"))
    df = df.withColumns(cols)
    if typed:
        df = df.withColumns({f"_k_{k}": F.expr(f"schema_of_variant(_V.`{k}`)") for k in typed})
    return df


def with_numbers(df: DataFrame, keys: list[str], body: str = "body", text: str = "payload") -> DataFrame:
    """Adds ``_L`` as :func:`with_fields` does and, only where a key gave no plain JSON integer, ``_V``.

    Most readings hold plain integers alone. Those are read from the text in one go; only the
    others are converted value by value.
    """
    df = df.withColumn("_plain", F.from_json(text, _struct_type(keys, "bigint")))
    complete = F.expr(" AND ".join(f"_plain.`{k}` IS NOT NULL" for k in keys))
    return df.withColumns({
        "_L": F.when(complete, F.col("_plain")).otherwise(F.try_variant_get(F.col(body), "$", _struct_type(keys, "bigint"))),
        "_V": F.when(~complete, F.try_variant_get(F.col(body), "$", _struct_type(keys, "variant"))),
    }).drop("_plain")


def drop_fields(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c in ("_L", "_V") or c.startswith("_k_")])


@dataclass(frozen=True)
class Field:
    """One key, as SQL expression text over the columns :func:`with_fields` added."""

    key: str

    @property
    def raw(self) -> str:
        return f"_V.`{self.key}`"

    @property
    def kind(self) -> str:
        return f"_k_{self.key}"

    @property
    def present(self) -> str:
        return f"({self.raw} IS NOT NULL)"

    @property
    def is_null(self) -> str:
        """Present with a JSON null value."""
        return f"coalesce(is_variant_null({self.raw}), false)"

    @property
    def is_string(self) -> str:
        return f"({self.kind} = 'STRING')"

    @property
    def is_bool(self) -> str:
        return f"({self.kind} = 'BOOLEAN')"

    def string(self) -> str:
        """The value when it is a JSON string (needs the key in ``typed``)."""
        return f"CASE WHEN {self.is_string} THEN {self.as_text()} END"

    def as_text(self) -> str:
        """The value as text: strings as sent, numbers and literals as written."""
        return f"try_variant_get({self.raw}, '$', 'string')"

    def as_long(self) -> str:
        return f"_L.`{self.key}`"

    def text(self) -> str:
        """Strings as sent; objects, lists and other values as JSON text; null for null."""
        return (f"CASE WHEN NOT {self.present} OR {self.is_null} THEN CAST(NULL AS STRING) "
                f"WHEN {self.is_string} THEN {self.as_text()} ELSE to_json({self.raw}) END")


def any_too_large(keys: list[str]) -> str:
    """Whether a key holds a whole number beyond the range of a 64-bit long.

    Of the values that gave no long, those are the JSON numbers and the strings of only a
    sign and digits. Needs ``_L`` and ``_V``, which may be null where every key gave a long.
    """
    unread = ", ".join(f"CASE WHEN _L.`{k}` IS NULL THEN _V.`{k}` END" for k in keys)
    return (f"(_V IS NOT NULL AND exists(array({unread}), v -> coalesce(CASE WHEN schema_of_variant(v) = 'STRING' "
            r"THEN try_variant_get(v, '$', 'string') RLIKE r'^\s*[+-]?[0-9]+\s*$' "
            "ELSE schema_of_variant(v) RLIKE '^(BIGINT|FLOAT|DOUBLE|DECIMAL)' END, false)))")


def fits(value: str, bits: int) -> str:
    lo, hi = -(1 << (bits - 1)), (1 << (bits - 1)) - 1
    return f"({value} BETWEEN {lo} AND {hi})"
