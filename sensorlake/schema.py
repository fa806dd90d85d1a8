"""Explicit schema definitions. The library never uses schema inference."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types. Every column is nullable."""

READING = {
    "device_id": "string",
    "event_ts": "timestamp_ntz",
    "temperature": "double",
    "humidity": "double",
    "record_id": "bigint",
}
MESSAGE = {"log_offset": "bigint", "logged_at": "timestamp_ntz", "payload": "binary"}
# A message's topic partition and offset. Populated for tables that declare these columns.
POSITION = {"partition_id": "int", "partition_offset": "bigint"}
REJECTED_MESSAGE = {**MESSAGE, "reject_reason": "string"}
SAMPLE = {
    "sample_id": "bigint",
    "run_id": "bigint",
    "sensor_no": "bigint",
    "sampled_at": "timestamp_ntz",
    "temperature": "double",
    "humidity": "double",
}
ARCHIVE = {
    "archive_id": "bigint",
    "file_name": "string",
    "uploaded_at": "timestamp_ntz",
    "file_text": "string",
}
CORRECTION = {
    "correction_id": "bigint",
    "issued_at": "timestamp_ntz",
    "change_type": "string",
    **READING,
}
FAULT_REPORT = {
    "report_id": "bigint",
    "device_id": "string",
    "event_day": "date",
    "is_faulty": "boolean",
}

# Required fields of every JSON message. `timestamp` is an ISO-8601 string, stored as `event_ts`.
WIRE_FIELDS = {
    "device_id": "string",
    "timestamp": "string",
    "temperature": "double",
    "humidity": "double",
    "record_id": "bigint",
}

# Composite key of a reading. `record_id` alone isn't unique, as it resets on producer restart.
READING_KEY = ("device_id", "event_ts", "record_id")


def added_columns(schema: Schema) -> list[str]:
    """Return the columns of a readings table that are populated from optional message fields."""
    return [name for name in schema if name not in READING | MESSAGE | POSITION]


def quoted(*name_parts: str) -> str:
    """Quote a simple or qualified name as a SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name_parts)


def to_ddl(schema: Schema) -> str:
    """Format the schema as a column list for DDL statements and readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def conform_to_schema(df: DataFrame, schema: Schema = READING) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to the declared types."""
    return df.selectExpr(
        *(
            f"CAST({quoted(name)} AS {data_type}) AS {quoted(name)}"
            for name, data_type in schema.items()
        )
    )
