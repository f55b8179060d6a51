"""Reference SQL (DuckDB) for the energy jobs, over the landed tables as views.

It restates the rules independently of the Spark code: route and validate
history messages, keep the last arrival per (device_id, ts), then roll up.
Tests run it next to the Spark jobs and compare the results.
"""

from __future__ import annotations

# Integer conversion of one body key (strict: absent is 0, anything unusable is null).
_STRICT = """CASE
  WHEN json_type(payload, '$.{k}') IS NULL THEN 0
  WHEN json_type(payload, '$.{k}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(payload->>'$.{k}' AS BIGINT)
  WHEN json_type(payload, '$.{k}') = 'DOUBLE' THEN TRY_CAST(trunc(CAST(payload->>'$.{k}' AS DOUBLE)) AS BIGINT)
  WHEN json_type(payload, '$.{k}') = 'BOOLEAN' THEN CASE WHEN payload->>'$.{k}' = 'true' THEN 1 ELSE 0 END
  WHEN json_type(payload, '$.{k}') = 'VARCHAR' AND regexp_full_match(payload->>'$.{k}', '\\s*[+-]?[0-9]+\\s*')
    THEN TRY_CAST(regexp_replace(payload->>'$.{k}', '^\\s+|\\s+$', '', 'g') AS BIGINT)
END"""

_MEASURES = ("charge_wh_total", "discharge_wh_total", "pv_wh_total", "grid_wh_total", "load_wh_total")

_TS_TEXT = "payload->>'$.ts'"
_TS = f"""CASE
  WHEN json_type(payload, '$.ts') IS NULL OR json_type(payload, '$.ts') = 'NULL' OR {_TS_TEXT} = ''
    THEN date_trunc('second', received_at AT TIME ZONE 'UTC')
  WHEN json_type(payload, '$.ts') = 'VARCHAR' AND regexp_full_match({_TS_TEXT},
       '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?')
    THEN TRY_CAST(CASE WHEN regexp_matches({_TS_TEXT}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {_TS_TEXT}
                       ELSE {_TS_TEXT} || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
END"""

# The merged energy history: one row per (device_id, ts), last arrival wins.
MERGED_ENERGY_HISTORY_CTE = f"""
WITH one_copy AS (
  SELECT seq, topic, payload, received_at FROM messages
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at) = 1
), history_messages AS (
  SELECT seq, received_at, payload, TRY_CAST(string_split(topic, '/')[2] AS BIGINT) AS device_id
  FROM one_copy
  WHERE len(string_split(topic, '/')) >= 3
    AND string_split(topic, '/')[1] = 'devices'
    AND string_split(topic, '/')[3] = 'history'
    AND string_split(topic, '/')[-1] = 'history'
    AND regexp_full_match(string_split(topic, '/')[2], '[0-9]+')
    AND TRY_CAST(string_split(topic, '/')[2] AS BIGINT) IS NOT NULL
    AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND len(json_keys(payload)) = len(list_distinct(json_keys(payload)))
), parsed AS (
  SELECT seq, received_at, device_id, {_TS} AS ts,
         {", ".join(_STRICT.format(k=m) + f" AS {m}" for m in _MEASURES)}
  FROM history_messages
), valid AS (
  SELECT * FROM parsed
  WHERE ts IS NOT NULL
    AND {" AND ".join(f"{m} IS NOT NULL" for m in _MEASURES)}
    AND {" AND ".join(f"{m} >= 0" for m in _MEASURES if m != "grid_wh_total")}
), history AS (
  SELECT device_id, ts, CAST(date_trunc('month', ts) AS DATE) AS ts_month,
         {", ".join(_MEASURES)}
  FROM valid
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY received_at DESC, seq DESC) = 1
)
"""

INGEST_ENERGY_HISTORY_SQL = MERGED_ENERGY_HISTORY_CTE + """
SELECT device_id, ts, ts_month, charge_wh_total, discharge_wh_total, pv_wh_total, grid_wh_total,
       load_wh_total
FROM history
"""


def _rollup(start: str, end: str, grain: str) -> str:
    bucket = {"hour": "date_trunc('hour', ts)", "day": "CAST(ts AS DATE)",
              "month": "CAST(date_trunc('month', ts) AS DATE)"}[grain]
    cols = {g: (f"bucket AS {g}" if g == grain else
                f"CAST(NULL AS {'TIMESTAMP' if g == 'hour' else 'DATE'}) AS {g}")
            for g in ("hour", "day", "month")}
    sums = ", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in _MEASURES)
    return MERGED_ENERGY_HISTORY_CTE + f"""
, sums AS (
  SELECT device_id, {bucket} AS bucket, {sums}
  FROM history
  WHERE ts >= TIMESTAMP '{start}' AND ts < TIMESTAMP '{end}'
  GROUP BY ALL
)
SELECT s.device_id, coalesce(d.device_sn, printf('SN%04d', s.device_id)) AS device_sn,
       {cols['hour']}, {cols['day']}, {cols['month']}, {", ".join(_MEASURES)},
       row_number() OVER (ORDER BY bucket DESC, s.device_id) AS position
FROM sums s LEFT JOIN devices d ON d.id = s.device_id
"""


ENERGY_ROLLUP_MONTH_DAILY_SQL = _rollup("2026-03-01 00:00:00", "2026-04-01 00:00:00", "day")
ENERGY_ROLLUP_DAY_HOURLY_SQL = _rollup("2026-02-10 00:00:00", "2026-02-11 00:00:00", "hour")
ENERGY_ROLLUP_WEEK_DAILY_SQL = _rollup("2026-05-11 00:00:00", "2026-05-18 00:00:00", "day")
ENERGY_ROLLUP_QUARTER_MONTHLY_SQL = _rollup("2026-04-01 00:00:00", "2026-07-01 00:00:00", "month")
ENERGY_ROLLUP_YEAR_MONTHLY_SQL = _rollup("2026-01-01 00:00:00", "2027-01-01 00:00:00", "month")

ENERGY_BUCKET_COUNT_SQL = MERGED_ENERGY_HISTORY_CTE + """
SELECT count(*) AS bucket_count FROM (
  SELECT DISTINCT device_id, CAST(ts AS DATE)
  FROM history WHERE ts >= TIMESTAMP '2026-03-01 00:00:00' AND ts < TIMESTAMP '2026-04-01 00:00:00')
"""

FLEET_DAILY_ENERGY_SQL = MERGED_ENERGY_HISTORY_CTE + f"""
SELECT CAST(ts AS DATE) AS day, count(DISTINCT device_id) AS devices, count(*) AS rows,
       {", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in _MEASURES)}
FROM history GROUP BY 1
"""

ENERGY_BY_MODEL_MONTH_SQL = MERGED_ENERGY_HISTORY_CTE + f"""
SELECT d.model, h.ts_month AS month, count(DISTINCT h.device_id) AS devices,
       {", ".join(f"CAST(sum(h.{m}) AS BIGINT) AS {m}" for m in _MEASURES)}
FROM history h LEFT JOIN devices d ON d.id = h.device_id
GROUP BY 1, 2
"""

REFERENCE_SQL = {
    "ingest_energy_history": INGEST_ENERGY_HISTORY_SQL,
    "energy_rollup_month_daily": ENERGY_ROLLUP_MONTH_DAILY_SQL,
    "energy_rollup_day_hourly": ENERGY_ROLLUP_DAY_HOURLY_SQL,
    "energy_rollup_week_daily": ENERGY_ROLLUP_WEEK_DAILY_SQL,
    "energy_rollup_quarter_monthly": ENERGY_ROLLUP_QUARTER_MONTHLY_SQL,
    "energy_rollup_year_monthly": ENERGY_ROLLUP_YEAR_MONTHLY_SQL,
    "energy_bucket_count": ENERGY_BUCKET_COUNT_SQL,
    "fleet_daily_energy": FLEET_DAILY_ENERGY_SQL,
    "energy_by_model_month": ENERGY_BY_MODEL_MONTH_SQL,
}
