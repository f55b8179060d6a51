"""Typed scans of the landed tables.

Every table is read with a fixed schema, so nothing is inferred and a missing
optional column takes its declared default instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Columns of every table, as Spark DDL. The envelope is the landed form of a
# broker message: arrival order comes from ``seq``, never from file order.
SCHEMAS: dict[str, str] = {
    "messages": "seq bigint, topic string, payload string, received_at timestamp",
    "devices": ("id bigint, device_sn string, model string, firmware_version string, "
                "user_id bigint, dealer_id bigint, location string, status string, "
                "installed_at timestamp, created_at timestamp"),
    "users": "id bigint, username string, email string, role string, created_at timestamp",
    "rpc_log": ("id bigint, device_id bigint, operator string, request_id string, "
                "para_name string, para_value string, status string, message string, "
                "created_at timestamp, confirmed_at timestamp"),
    "command_requests": ("seq bigint, requested_at timestamp, user_id bigint, device_sn string, "
                         "para_name string, para_value string, message string"),
    "ownership_requests": ("seq bigint, requested_at timestamp, user_id bigint, "
                           "device_sn string, action string"),
    "email_codes": ("id bigint, email string, code string, purpose string, "
                    "expires_at timestamp, used boolean, created_at timestamp"),
    "signup_attempts": ("seq bigint, attempted_at timestamp, username string, email string, "
                        "code string"),
    "firmware_files": ("id bigint, device_type string, version string, filename string, "
                       "file_size int, md5 string, sha256 string, notes string, "
                       "release_notes string, status string, is_active boolean, "
                       "force_update boolean, min_hardware_version string, "
                       "download_count bigint, uploaded_at timestamp, uploaded_by string, "
                       "deprecated_at timestamp"),
    "firmware_audit": ("id bigint, firmware_id bigint, action string, performed_by string, "
                       "performed_at timestamp, details string"),
    "firmware_uploads": ("seq bigint, uploaded_at timestamp, uploaded_by string, "
                         "device_type string, version string, min_hardware_version string, "
                         "status string, force_update boolean, notes string, "
                         "release_notes string, filename string, content binary"),
    "firmware_checks": ("seq bigint, checked_at timestamp, device_sn string, "
                        "device_type string, hardware_version string, current_version string"),
    "firmware_reports": "seq bigint, reported_at timestamp, device_id bigint, firmware_version string",
}

# Declared defaults for columns a landed file may lack.
DEFAULTS: dict[str, dict[str, object]] = {
    "users": {"role": "user"},
    "email_codes": {"used": False},
    "rpc_log": {"status": "pending"},
    "firmware_files": {"status": "released", "is_active": True, "force_update": False,
                       "download_count": 0},
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one landed table with its fixed schema.

    Columns absent from the files come back null and then take their declared
    default, so older files keep loading after a column is added.
    """
    df = spark.read.schema(schema_of(name)).parquet(table_path(base_dir, name))
    defaults = DEFAULTS.get(name)
    if defaults:
        df = df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
    return df


def read_messages(spark: SparkSession, source: str) -> DataFrame:
    """Landed envelopes as a batch DataFrame (a parquet file or a folder of them)."""
    return spark.read.schema(schema_of("messages")).parquet(source)


def read_message_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Landed envelopes as a stream: each new parquet file in ``folder`` is read once."""
    return (spark.readStream.schema(schema_of("messages"))
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def empty_table(spark: SparkSession, name_or_ddl: str) -> DataFrame:
    ddl = SCHEMAS.get(name_or_ddl, name_or_ddl)
    return spark.createDataFrame([], StructType.fromDDL(ddl))
