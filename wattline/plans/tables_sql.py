"""Reference SQL (DuckDB) for the jobs over the registry, account and catalogue tables.

Each statement restates a job's rules over the landed tables registered as views;
tests run it next to the Spark job and compare the results.
"""

from __future__ import annotations

_STATUSES = "('draft', 'testing', 'released', 'deprecated')"
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _trim(col: str) -> str:
    return _TRIM.format(c=col)


OWNER_DEVICES_SQL = """
SELECT user_id, id, device_sn, row_number() OVER (PARTITION BY user_id ORDER BY id DESC) AS position
FROM devices WHERE user_id IS NOT NULL
"""

EXPIRE_CODES_SQL = """
SELECT id, email, expires_at FROM email_codes
WHERE expires_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND NOT used
"""

EXPIRE_RPC_LOG_SQL = """
SELECT id, created_at FROM rpc_log
WHERE created_at >= TIMESTAMPTZ '2026-06-30 23:59:59+00' - INTERVAL 30 DAY
"""

PURGE_RPC_LOG_SQL = """
SELECT id, device_id FROM rpc_log
WHERE device_id NOT IN (SELECT id FROM devices WHERE status = 'retired' AND id IS NOT NULL)
"""

ORPHAN_ROWS_SQL = """
SELECT 'rpc_log' AS child_table, id AS child_id, 'device_id' AS "column", device_id AS value
FROM rpc_log WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT id FROM devices)
UNION ALL
SELECT 'devices', id, 'user_id', user_id
FROM devices WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
"""

RESOLVE_ACCOUNTS_SQL = """
WITH ids AS (
  SELECT email AS identifier FROM signup_attempts WHERE email IS NOT NULL
  UNION SELECT username FROM signup_attempts WHERE username IS NOT NULL
)
SELECT DISTINCT i.identifier, u.id AS user_id, u.username, u.email, u.role
FROM ids i JOIN users u ON i.identifier = u.email OR i.identifier = u.username
"""

VALIDATE_FIRMWARE_UPLOADS_SQL = f"""
WITH clean AS (
  SELECT seq, status, filename, content,
         upper({_trim('device_type')}) AS t, {_trim('version')} AS v,
         upper({_trim('min_hardware_version')}) AS hw
  FROM firmware_uploads
), checked AS (
  SELECT *, CASE
    WHEN status IS NULL OR status NOT IN {_STATUSES} THEN 'status'
    WHEN NOT coalesce(lower(filename) LIKE '%.bin', false) THEN 'filename'
    WHEN NOT coalesce(regexp_full_match(v, '[0-9]+\\.[0-9]+\\.[0-9]+-[0-9]{{8}}'), false) THEN 'version'
    WHEN NOT coalesce(regexp_full_match(hw, 'V[0-9]+\\.[0-9]+'), false) THEN 'hardware_version'
    WHEN coalesce(octet_length(content), 0) = 0 THEN 'empty'
    WHEN coalesce(t, '') = '' THEN 'device_type'
  END AS reason FROM clean
)
SELECT seq,
       CASE WHEN reason IS NULL THEN t END AS device_type,
       CASE WHEN reason IS NULL THEN v END AS version,
       CASE WHEN reason IS NULL THEN hw END AS min_hardware_version,
       status,
       CASE WHEN reason IS NULL THEN t || '-' || v || '.bin' END AS filename,
       reason
FROM checked
"""

FIRMWARE_MANIFEST_SQL = """
SELECT seq, CAST(octet_length(content) AS INTEGER) AS file_size, md5(content) AS md5,
       sha256(content) AS sha256
FROM firmware_uploads
WHERE octet_length(content) > 0 AND lower(filename) LIKE '%.bin'
"""

REJECT_DUPLICATE_FIRMWARE_SQL = VALIDATE_FIRMWARE_UPLOADS_SQL.replace(
    "SELECT seq,\n       CASE WHEN reason IS NULL THEN t END AS device_type",
    "SELECT * FROM (SELECT seq,\n       CASE WHEN reason IS NULL THEN t END AS device_type", 1) + """
) v
WHERE reason IS NULL
  AND NOT EXISTS (SELECT 1 FROM firmware_files f WHERE f.device_type = v.device_type AND f.version = v.version)
  AND NOT EXISTS (SELECT 1 FROM firmware_files f WHERE f.filename = v.filename)
QUALIFY row_number() OVER (PARTITION BY device_type, version ORDER BY seq) = 1
"""
REJECT_DUPLICATE_FIRMWARE_SQL = ("SELECT seq, device_type, version, filename FROM ("
                                 + REJECT_DUPLICATE_FIRMWARE_SQL + ")")

_PART = ("coalesce(TRY_CAST(nullif(split_part(split_part({v}, '-', 1), '.', {i}), '') AS BIGINT), 0)")
_RANK = ", ".join(_PART.format(v="version", i=i) + " DESC" for i in (1, 2, 3))


def _resolve(status: str) -> str:
    return f"""
WITH checks AS (
  SELECT seq, upper({_trim('device_type')}) AS t, upper({_trim('hardware_version')}) AS hw, current_version
  FROM firmware_checks
), good AS (
  SELECT *, split_part(hw, '.', 1) AS major FROM checks
  WHERE regexp_full_match(hw, 'V[0-9]+\\.[0-9]+')
), picked AS (
  SELECT g.seq, g.current_version, f.*
  FROM good g JOIN firmware_files f
    ON f.device_type = g.t AND f.is_active AND f.status = '{status}'
   AND upper(split_part(f.min_hardware_version, '.', 1)) = g.major
  QUALIFY row_number() OVER (PARTITION BY g.seq ORDER BY {_RANK}, f.uploaded_at DESC, f.id DESC) = 1
)
"""


LATEST_FIRMWARE_PER_CHECK_SQL = _resolve("released") + """
SELECT seq, id AS firmware_id, device_type, version AS latest_version, '/ota/' || filename AS download_url,
       md5, sha256, file_size, force_update, min_hardware_version
FROM picked
"""

LATEST_STAGING_FIRMWARE_SQL = _resolve("testing") + """
SELECT seq, id AS firmware_id, version AS latest_version, '/ota/' || filename AS download_url, status,
       download_count
FROM picked
"""

_TUPLE = ("[" + ", ".join(_PART.format(v="{v}", i=i) for i in (1, 2, 3))
          + ", coalesce(TRY_CAST(split_part({v}, '-', 2) AS BIGINT), 0)]")

FIRMWARE_UPDATE_PLAN_SQL = _resolve("released") + f"""
SELECT seq, {_trim('current_version')} AS current, version AS latest_version,
       coalesce(regexp_full_match({_trim('current_version')}, '[0-9]+\\.[0-9]+\\.[0-9]+-[0-9]{{8}}')
                AND {_TUPLE.format(v='version')} > {_TUPLE.format(v=_trim('current_version'))}, false)
         AS has_update
FROM picked
"""

LIST_FIRMWARE_SQL = """
SELECT id, device_type, version, status, uploaded_at, '/ota/' || filename AS download_url,
       row_number() OVER (PARTITION BY device_type ORDER BY uploaded_at DESC, id) AS position
FROM firmware_files WHERE is_active
"""

SEARCH_FIRMWARE_AUDIT_SQL = """
SELECT id, action, performed_by, performed_at,
       details->>'$.device_type' AS device_type, details->>'$.version' AS version,
       details->>'$.status' AS status,
       row_number() OVER (ORDER BY performed_at DESC, id) AS position
FROM firmware_audit WHERE details->>'$.device_type' = 'HX-5K'
"""

DELETE_FIRMWARE_SQL = """
SELECT id AS firmware_id, 'delete' AS action, 'ops' AS performed_by, device_type, version, filename
FROM firmware_files WHERE status = 'deprecated'
"""

SET_FIRMWARE_STATUS_SQL = """
SELECT id,
  CASE status WHEN 'testing' THEN 'deprecated' WHEN 'deprecated' THEN 'released' ELSE status END AS status,
  CASE WHEN status = 'testing' THEN coalesce(deprecated_at, TIMESTAMPTZ '2026-07-01 00:00:00+00')
       WHEN status = 'deprecated' THEN NULL ELSE deprecated_at END AS deprecated_at
FROM firmware_files
"""

BIND_DEVICES_SQL = """
WITH reqs AS (
  SELECT DISTINCT seq, requested_at, user_id, device_sn, action FROM ownership_requests WHERE action = 'bind'
), joined AS (
  SELECT r.*, d.id AS device_id, d.user_id AS owner,
         first_value(r.user_id) OVER (PARTITION BY d.id ORDER BY r.requested_at, r.seq) AS first_user,
         row_number() OVER (PARTITION BY d.id ORDER BY r.requested_at, r.seq) AS n
  FROM reqs r LEFT JOIN devices d ON d.device_sn = r.device_sn
)
SELECT seq, device_sn, user_id, CASE
  WHEN device_id IS NULL THEN 'not_found'
  WHEN owner IS NULL AND n = 1 THEN 'bound'
  WHEN user_id = coalesce(owner, first_user) THEN 'already_yours'
  ELSE 'conflict' END AS outcome
FROM joined
"""

UNBIND_DEVICES_SQL = """
WITH reqs AS (
  SELECT DISTINCT seq, requested_at, user_id, device_sn, action FROM ownership_requests WHERE action = 'unbind'
), joined AS (
  SELECT r.*, d.id AS device_id, d.user_id AS owner,
         row_number() OVER (PARTITION BY d.id, r.user_id = d.user_id ORDER BY r.requested_at, r.seq) AS n
  FROM reqs r LEFT JOIN devices d ON d.device_sn = r.device_sn
)
SELECT seq, device_sn, user_id, CASE
  WHEN device_id IS NULL THEN 'not_found'
  WHEN user_id = owner AND n = 1 THEN 'unbound'
  ELSE 'not_yours' END AS outcome
FROM joined
"""

REFERENCE_SQL = {
    "owner_devices": OWNER_DEVICES_SQL,
    "expire_codes": EXPIRE_CODES_SQL,
    "expire_rpc_log": EXPIRE_RPC_LOG_SQL,
    "purge_rpc_log": PURGE_RPC_LOG_SQL,
    "orphan_rows": ORPHAN_ROWS_SQL,
    "resolve_accounts": RESOLVE_ACCOUNTS_SQL,
    "validate_firmware_uploads": VALIDATE_FIRMWARE_UPLOADS_SQL,
    "firmware_manifest": FIRMWARE_MANIFEST_SQL,
    "reject_duplicate_firmware": REJECT_DUPLICATE_FIRMWARE_SQL,
    "latest_firmware_per_check": LATEST_FIRMWARE_PER_CHECK_SQL,
    "latest_staging_firmware": LATEST_STAGING_FIRMWARE_SQL,
    "firmware_update_plan": FIRMWARE_UPDATE_PLAN_SQL,
    "list_firmware": LIST_FIRMWARE_SQL,
    "search_firmware_audit": SEARCH_FIRMWARE_AUDIT_SQL,
    "delete_firmware": DELETE_FIRMWARE_SQL,
    "set_firmware_status": SET_FIRMWARE_STATUS_SQL,
    "bind_devices": BIND_DEVICES_SQL,
    "unbind_devices": UNBIND_DEVICES_SQL,
}
