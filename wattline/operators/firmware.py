"""Firmware catalogue: manifests, upload validation, publishing and resolution.

Resolution ranks the catalogue once per (device type, hardware major, status),
a table whose size is the number of images, and then answers every device
check with an equi-join, instead of ranking candidates per check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.time import ts_lit
from wattline.operators.paging import number_rows

# Statuses an image may have in the catalogue.
FIRMWARE_STATUSES = ("draft", "testing", "released", "deprecated")
# Firmware version 'major.minor.patch-YYYYMMDD' and hardware version 'Vmajor.minor'.
VERSION_PATTERN = r"^[0-9]+\.[0-9]+\.[0-9]+-[0-9]{8}\z"
HW_VERSION_PATTERN = r"^V[0-9]+\.[0-9]+\z"
# The eleven fields of an upload's audit details, in the order they are written.
UPLOAD_DETAIL_FIELDS = ("device_type", "version", "filename", "file_size", "md5", "sha256",
                        "notes", "release_notes", "status", "force_update", "min_hardware_version")
CATALOG_COLUMNS = ["id", "device_type", "version", "filename", "file_size", "md5", "sha256", "notes",
                   "release_notes", "status", "is_active", "force_update", "min_hardware_version",
                   "download_count", "uploaded_at", "uploaded_by", "deprecated_at"]


def strip(col: Column) -> Column:
    """Removes leading and trailing white space of any kind (``trim`` keeps tabs)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def is_bin_name(filename: Column) -> Column:
    return F.coalesce(F.lower(filename).endswith(".bin"), F.lit(False))


def version_parts(version: Column) -> Column:
    """``array(major, minor, patch, date)`` that sorts as whole numbers of any size do.

    Each part is its number of digits and the digits, without leading zeros; a missing or
    non-numeric part is 0.
    """
    base = F.split_part(version, F.lit("-"), F.lit(1))
    date = F.split_part(version, F.lit("-"), F.lit(2))

    def part(text: Column) -> Column:
        digits = F.coalesce(F.when(text.rlike(r"^[0-9]+\z"), F.regexp_replace(text, "^0+(?=.)", "")), F.lit("0"))
        return F.struct(F.length(digits).alias("length"), digits.alias("digits"))

    return F.array(*[part(F.split_part(base, F.lit("."), F.lit(i))) for i in (1, 2, 3)], part(date))


def hardware_major(hw: Column) -> Column:
    """Upper-cased text before the first '.', e.g. 'V1' for 'v1.9'."""
    return F.upper(F.split_part(hw, F.lit("."), F.lit(1)))


def firmware_manifest(uploads: DataFrame) -> DataFrame:
    """Size and checksums of every non-empty image named ``*.bin`` (any case)."""
    ok = (F.length("content") > 0) & is_bin_name(F.col("filename"))
    return uploads.filter(ok).select("seq", F.length("content").cast("int").alias("file_size"),
                                     F.md5("content").alias("md5"), F.sha2("content", 256).alias("sha256"))


def validate_firmware_uploads(uploads: DataFrame) -> DataFrame:
    """Each upload with its clean form, or the first failing check as ``reason``.

    Checks in order: status (exact), filename ends in .bin, version, hardware
    version, content not empty, device type not empty. Valid rows get the
    trimmed upper-cased type and hardware version, the trimmed version and the
    stored file name ``{TYPE}-{version}.bin``.
    """
    device_type = F.upper(strip(F.col("device_type")))
    version = strip(F.col("version"))
    hw = F.upper(strip(F.col("min_hardware_version")))
    reason = (F.when(~F.coalesce(F.col("status").isin(*FIRMWARE_STATUSES), F.lit(False)), F.lit("status"))
              .when(~is_bin_name(F.col("filename")), F.lit("filename"))
              .when(~F.coalesce(version.rlike(VERSION_PATTERN), F.lit(False)), F.lit("version"))
              .when(~F.coalesce(hw.rlike(HW_VERSION_PATTERN), F.lit(False)), F.lit("hardware_version"))
              .when(F.coalesce(F.length("content"), F.lit(0)) == 0, F.lit("empty"))
              .when(F.coalesce(device_type, F.lit("")) == "", F.lit("device_type")))
    valid = reason.isNull()
    return uploads.select(
        "seq",
        F.when(valid, device_type).alias("device_type"),
        F.when(valid, version).alias("version"),
        F.when(valid, hw).alias("min_hardware_version"),
        "status",
        F.when(valid, F.concat(device_type, F.lit("-"), version, F.lit(".bin"))).alias("filename"),
        reason.alias("reason"))


def reject_duplicate_firmware(validated: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid uploads new to the catalogue, the first by seq per (type, version)."""
    fresh = (validated.filter(F.col("reason").isNull())
             .join(catalog.select("device_type", "version"), ["device_type", "version"], "left_anti")
             .join(catalog.select("filename"), "filename", "left_anti"))
    first = fresh.groupBy("device_type", "version").agg(F.min(F.struct("seq", "filename")).alias("_f"))
    return first.select("_f.seq", "device_type", "version", "_f.filename")


def publish_firmware(uploads: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New catalogue rows and their 'upload' audit rows.

    A new id is the catalogue's greatest id plus the upload's seq: unique,
    computed without ordering all uploads in one task, and the same when a
    batch is replayed.
    """
    validated = validate_firmware_uploads(uploads)
    kept = reject_duplicate_firmware(validated, catalog)
    manifest = firmware_manifest(uploads)
    clean = validated.select("seq", "min_hardware_version")
    sent = uploads.select("seq", "notes", "release_notes", "force_update", "uploaded_at", "uploaded_by",
                          F.col("status"))
    rows = kept.join(clean, "seq").join(manifest, "seq").join(sent, "seq")
    base = catalog.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base")).withColumn("_one", F.lit(1))
    # One row holding the greatest id: a proven-size broadcast.
    rows = (rows.withColumn("_one", F.lit(1)).join(F.broadcast(base), "_one")
            .withColumn("id", F.col("_base") + F.col("seq")))
    new_rows = rows.select(
        "id", "device_type", "version", "filename", "file_size", "md5", "sha256", "notes",
        "release_notes", "status", F.lit(True).alias("is_active"), "force_update",
        "min_hardware_version", F.lit(0).cast("bigint").alias("download_count"), "uploaded_at",
        "uploaded_by",
        F.when(F.col("status") == "deprecated", F.col("uploaded_at")).alias("deprecated_at"))
    details = F.to_json(F.struct(*[F.col(c) for c in UPLOAD_DETAIL_FIELDS]), {"ignoreNullFields": "false"})
    audit = new_rows.select(F.col("id").alias("firmware_id"), F.lit("upload").alias("action"),
                            F.col("uploaded_by").alias("performed_by"),
                            F.col("uploaded_at").alias("performed_at"), details.alias("details"))
    return new_rows, audit


def best_images(catalog: DataFrame, status: str) -> DataFrame:
    """Per (device_type, hardware major) the newest active image in ``status``.

    Newest means the greatest (major, minor, patch) as integers, then the
    latest upload; the build date inside the version does not count.
    """
    cands = catalog.filter((F.col("status") == status) & F.col("is_active")).withColumns({
        "_hw_major": hardware_major(F.col("min_hardware_version")),
        "_v": F.slice(version_parts(F.col("version")), 1, 3)})
    best = cands.groupBy("device_type", "_hw_major").agg(
        F.max(F.struct("_v", "uploaded_at", "id")).alias("_b"))
    return best.select("device_type", "_hw_major", F.col("_b.id").alias("firmware_id")) \
        .join(catalog.withColumnRenamed("id", "firmware_id").drop("device_type"), "firmware_id")


def _normal_checks(checks: DataFrame) -> DataFrame:
    hw = F.upper(strip(F.col("hardware_version")))
    return (checks.withColumns({"_type": F.upper(strip(F.col("device_type"))), "_hw": hw})
            .filter(F.coalesce(F.col("_hw").rlike(HW_VERSION_PATTERN), F.lit(False)))
            .withColumn("_hw_major", hardware_major(F.col("_hw"))))


def resolve_checks(checks: DataFrame, catalog: DataFrame, status: str) -> DataFrame:
    """Each well-formed device check joined to its newest candidate image."""
    best = best_images(catalog, status).withColumnRenamed("device_type", "_type")
    return _normal_checks(checks).join(best, ["_type", "_hw_major"])


def latest_firmware(checks: DataFrame, catalog: DataFrame) -> DataFrame:
    return resolve_checks(checks, catalog, "released").select(
        "seq", "firmware_id", F.col("_type").alias("device_type"), F.col("version").alias("latest_version"),
        F.concat(F.lit("/ota/"), F.col("filename")).alias("download_url"), "md5", "sha256", "file_size",
        "force_update", "min_hardware_version")


def latest_staging_firmware(checks: DataFrame, catalog: DataFrame, status: str) -> DataFrame:
    if status not in ("draft", "testing"):
        raise ValueError("staging status is 'draft' or 'testing'")
    return resolve_checks(checks, catalog, status).select(
        "seq", "firmware_id", F.col("version").alias("latest_version"),
        F.concat(F.lit("/ota/"), F.col("filename")).alias("download_url"), "status", "download_count")


def firmware_update_plan(checks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Whether a newer released image exists, comparing (major, minor, patch, date)."""
    latest = latest_firmware(checks, catalog).select("seq", "latest_version")
    current = strip(F.col("current_version"))
    rows = latest.join(checks.select("seq", current.alias("current")), "seq")
    newer = (F.coalesce(F.col("current").rlike(VERSION_PATTERN), F.lit(False))
             & (version_parts(F.col("latest_version")) > version_parts(F.col("current"))))
    return rows.select("seq", "current", "latest_version", F.coalesce(newer, F.lit(False)).alias("has_update"))


def rollout_progress(checks: DataFrame, catalog: DataFrame, reports: DataFrame, devices: DataFrame) -> DataFrame:
    """Per released image, the devices it is meant for and those that already run it.

    A device is meant to run the image its last resolvable check found. It runs the version it
    stated last, in a check or in a report; at equal times a report counts.
    """
    checks = checks.filter(F.col("device_sn").isNotNull())
    image = F.struct("checked_at", "seq", "firmware_id", F.col("_type").alias("device_type"), "version")
    targets = resolve_checks(checks, catalog, "released").groupBy("device_sn").agg(F.max(image).alias("_target"))
    stated = checks.select("device_sn", F.col("checked_at").alias("at"), F.lit(0).alias("source"), "seq",
                           F.col("current_version").alias("stated"))
    reported = (reports.withColumnRenamed("device_id", "id").join(devices.select("id", "device_sn"), "id")
                .select("device_sn", F.col("reported_at").alias("at"), F.lit(1).alias("source"), "seq",
                        F.col("firmware_version").alias("stated")))
    versions = (stated.unionByName(reported).filter(F.col("stated").isNotNull()).groupBy("device_sn")
                .agg(F.max(F.struct("at", "source", "seq", "stated")).alias("_last")))
    return (targets.join(versions, "device_sn", "left")
            .groupBy("_target.device_type", "_target.firmware_id", F.col("_target.version").alias("latest_version"))
            .agg(F.count(F.lit(1)).alias("devices"),
                 F.count_if(strip(F.col("_last.stated")) == F.col("_target.version")).alias("updated")))


def list_firmware(catalog: DataFrame, device_type: str | None = None, status: str | None = None,
                  include_inactive: bool = False) -> DataFrame:
    """Catalogue rows per type, newest upload first, with download URLs."""
    rows = catalog
    if device_type:
        rows = rows.filter(F.col("device_type") == device_type.strip().upper())
    if status:
        rows = rows.filter(F.col("status") == status)
    if not include_inactive:
        rows = rows.filter(F.col("is_active"))
    rows = rows.select("id", "device_type", "version", "status", "uploaded_at",
                       F.concat(F.lit("/ota/"), F.col("filename")).alias("download_url"))
    return number_rows(rows, [F.col("uploaded_at").desc(), F.col("id").asc()], partition_by=["device_type"])


def search_firmware_audit(audit: DataFrame, action: str | None = None, performed_by: str | None = None,
                          device_type: str | None = None) -> DataFrame:
    """Audit entries, newest first, with type, version and status lifted from details."""
    rows = audit.withColumns({k: F.get_json_object("details", f"$.{k}")
                              for k in ("device_type", "version", "status")})
    if action:
        rows = rows.filter(F.col("action") == action)
    if performed_by:
        rows = rows.filter(F.col("performed_by") == performed_by)
    if device_type:
        rows = rows.filter(F.col("device_type") == device_type.upper())
    rows = rows.select("id", "action", "performed_by", "performed_at", "device_type", "version", "status")
    return number_rows(rows, [F.col("performed_at").desc(), F.col("id").asc()])


def delete_firmware(catalog: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Removes requested ids; returns (catalogue after, one audit row per removed image).

    ``requests`` holds ``id, performed_by, performed_at``; unknown ids do nothing.
    """
    removed = catalog.join(requests, "id")
    details = F.to_json(F.struct("device_type", "version", "filename"))
    audit = removed.select(F.col("id").alias("firmware_id"), F.lit("delete").alias("action"),
                           "performed_by", "performed_at", details.alias("details"),
                           "device_type", "version", "filename")
    return catalog.join(requests.select("id"), "id", "left_anti"), audit


def set_firmware_status(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Applies ``id, new_status, changed_at``; deprecation is stamped or cleared.

    Becoming 'deprecated' stamps ``deprecated_at`` when it is null; leaving
    'deprecated' clears it; other rows keep theirs.
    """
    joined = catalog.join(changes, "id", "left")
    new_status = F.coalesce(F.col("new_status"), F.col("status"))
    deprecated_at = (F.when((new_status == "deprecated") & (F.col("status") != "deprecated"),
                            F.coalesce(F.col("deprecated_at"), F.col("changed_at")))
                     .when((new_status != "deprecated") & (F.col("status") == "deprecated"),
                           F.lit(None).cast("timestamp"))
                     .when(new_status == "deprecated", F.coalesce(F.col("deprecated_at"), F.col("changed_at")))
                     .otherwise(F.col("deprecated_at")))
    return joined.withColumns({"status": new_status, "deprecated_at": deprecated_at}) \
        .drop("new_status", "changed_at")


def status_changes(catalog: DataFrame, moves: dict[str, str], at: str | dt.datetime) -> DataFrame:
    """Change requests moving every image in one status to another at ``at``."""
    mapping = F.create_map(*[F.lit(x) for kv in moves.items() for x in kv])
    return (catalog.filter(F.col("status").isin(*moves))
            .select("id", mapping[F.col("status")].alias("new_status"), ts_lit(at).alias("changed_at")))


# Statuses an upgrade attempt may report.
UPGRADE_STATUSES = ("pending", "downloading", "installing", "success", "failed", "rolled_back")


def merge_upgrade_log(log: DataFrame, changes: DataFrame) -> DataFrame:
    """The upgrade log after a batch of changes: the last change per id wins whole.

    ``changes`` carry the log columns plus ``changed_at`` and ``seq``; each
    applied change stamps ``updated_at``. Statuses outside the six known ones
    are kept out. There are no transition rules between statuses.
    """
    valid = changes.filter(F.col("status").isin(*UPGRADE_STATUSES))
    latest = (valid.withColumn("updated_at", F.col("changed_at"))
              .groupBy("id").agg(F.max(F.struct("changed_at", "seq", *[
                  F.col(c) for c in log.columns if c != "id"])).alias("_c")))
    replaced = latest.select("id", *[F.col(f"_c.{c}").alias(c) for c in log.columns if c != "id"])
    return log.join(replaced.select("id"), "id", "left_anti").unionByName(replaced.select(*log.columns))
