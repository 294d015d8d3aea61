"""Raw table schemas and readers. Table `name` is stored as the Parquet file or directory `name.parquet`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# All timestamps are UTC, stored without a time zone.
SCHEMAS = {
    "boards": """board_id BIGINT, board_code STRING, department STRING, utc_offset_minutes INT,
        response_target_minutes INT, holidays ARRAY<DATE>""",
    "members": "member_id BIGINT, login STRING, full_name STRING, is_bot BOOLEAN",
    "member_rates": "rate_id BIGINT, member_id BIGINT, valid_from DATE, hourly_cents BIGINT",
    "tickets": """ticket_id BIGINT, ticket_key STRING, board_id BIGINT, parent_id BIGINT, reporter_id BIGINT,
        created_at TIMESTAMP_NTZ, kind STRING, priority STRING, title STRING, description STRING,
        estimate_minutes INT, due_date DATE, tags ARRAY<STRING>,
        origin STRUCT<channel: STRING, locale: STRING>""",
    "ticket_changes": """change_id BIGINT, ticket_id BIGINT, actor_id BIGINT, changed_at TIMESTAMP_NTZ,
        received_at TIMESTAMP_NTZ, field_name STRING, new_value STRING""",
    "ticket_comments": """comment_id BIGINT, ticket_id BIGINT, author_id BIGINT, posted_at TIMESTAMP_NTZ,
        body STRING""",
    "ticket_links": "from_ticket_id BIGINT, to_ticket_id BIGINT, link_type STRING, linked_at TIMESTAMP_NTZ",
    "worklogs": """entry_id BIGINT, revision INT, is_deleted BOOLEAN, recorded_at TIMESTAMP_NTZ,
        ticket_id BIGINT, member_id BIGINT, started_at TIMESTAMP_NTZ, spent_minutes INT""",
    "timesheet_lines": "line_id BIGINT, file_name STRING, raw_line STRING",
    "intake_messages": "message_id BIGINT, received_at TIMESTAMP_NTZ, payload STRING",
    "region": "r_regionkey INT, r_name STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING",
    "orders": """o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE,
        o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING""",
}

# A micro-batch reads whole files up to this many bytes, and always at least one. The rest are deferred to later batches.
BATCH_BYTES_SETTING = "spark.trackmill.bytesPerBatch"
BATCH_BYTES = 32 << 30


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the raw table `name`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple raw tables and return them in the order of `names`."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table as a file stream. Each file is read only once, so files must be immutable."""
    options = {
        # By default, Spark ignores new files whose modification time is a week older than the latest file's.
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES)),
        "recursiveFileLookup": "true",
    }
    # Spark requires a plain path to be the same directory on every run. A glob can match a single file or be relocated.
    parent_dir, _, basename = table_path(data_dir, name).rpartition("/")
    pattern = f"{parent_dir}/{{{basename}}}"
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(pattern)


def check_schemas(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Raise a `SchemaError` listing every declared column that is missing from the files or has a different type."""
    errors = []
    for name in names:
        actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
        for field in StructType.fromDDL(SCHEMAS[name]):
            expected_type = field.dataType.simpleString()
            if field.name not in actual_types:
                errors.append(
                    f"{name}.{field.name} is missing, expected {expected_type}"
                )
            elif actual_types[field.name] != expected_type:
                errors.append(
                    f"{name}.{field.name} is {actual_types[field.name]}, expected {expected_type}"
                )
    if errors:
        raise SchemaError("; ".join(errors))
