"""Export: serialize Silver events to the producers' JSON format, for replay or handoff."""

from pyspark.sql import DataFrame, SparkSession

from tokentide import filesystem
from tokentide.functions.sql import case_when
from tokentide.functions.utc import iso_text
from tokentide.operators.small_tables import create_literal_df
from tokentide.runtime import UNSORTED_WRITE_SETTINGS, tuned
from tokentide.schema.events import COMMON_FIELDS, EVENT_TYPES, declared_fields
from tokentide.schema.tables import to_ddl

_EXPORT_SCHEMA = {"payload": "string", "event_date": "date"}
_STRING_CASTS = {
    "event_timestamp": iso_text("event_timestamp"),
    "event_date": "string(event_date)",
}


def export_json(events: DataFrame, path: str) -> DataFrame:
    """Write ``events`` as JSON Lines, overwriting their date partitions under ``path``, and return the export.

    Each line has exactly the fields of its event type, with keys sorted and nulls preserved. Silver is
    already partitioned by day, so no shuffle is needed.
    """
    payload_exprs = {
        event_type: _json_object(declared_fields(event_type))
        for event_type in EVENT_TYPES
    }
    lines = events.selectExpr(
        "event_date",
        case_when("event_type", payload_exprs, _json_object(COMMON_FIELDS)),
    )
    with tuned(events.sparkSession, UNSORTED_WRITE_SETTINGS):
        lines.write.partitionBy("event_date").mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).text(path)
    return read_export(events.sparkSession, path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read each exported line as ``payload``, with its event date, ID, type and key count."""
    has_partitions = filesystem.list_child_names(spark, path)
    lines = (
        spark.read.schema(to_ddl(_EXPORT_SCHEMA)).text(path)
        if has_partitions
        else create_literal_df(spark, _EXPORT_SCHEMA)
    )
    return lines.selectExpr(
        "*", "from_json(payload, 'map<string, string>') AS fields"
    ).selectExpr(
        "event_date",
        "fields.event_id",
        "fields.event_type",
        "size(fields) AS key_count",
        "payload",
    )


def _json_object(field_names: tuple[str, ...]) -> str:
    fields_sql = ", ".join(
        f"{_STRING_CASTS.get(name, name)} AS {name}" for name in sorted(field_names)
    )
    return f"to_json(struct({fields_sql}), map('ignoreNullFields', 'false'))"
