"""Factories for synthetic test events. Events are valid by default, and any field can be overridden."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tokentide.schema import events as model
from tokentide.schema.tables import (
    BRONZE_SCHEMA,
    LANDING_SCHEMA,
    SILVER_SCHEMA,
    TableSchema,
)

DAY = date(2026, 3, 10)
NEXT_DAY = DAY + timedelta(days=1)
NOON = datetime(2026, 3, 10, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_DEFAULT_VALUES = {
    "schema_version": "2.0",
    "user_id": "ada",
    "session_id": "s1",
    "conversation_id": "c1",
    "subscription_tier": "pro",
    "device_type": "tablet",
    "device_os": "ios",
    "country_code": "NZ",
    "login_status": "success",
    "prompt_char_count": 80,
    "prompt_token_count": 20,
    "prompt_category": "math",
    "model_provider": "api",
    "model_name": "small",
    "status": "success",
    "response_token_count": 60,
    "total_latency_ms": 700,
    "inference_latency_ms": 600,
    "queue_wait_ms": 30,
    "time_to_first_token_ms": 90,
    "estimated_cost_usd": 0.25,
    "server_region": "east",
    "response_id": "unknown",
    "feedback_type": "star_rating",
    "close_reason": "user_closed",
    "turn_count": 1,
    "conversation_duration_seconds": 45,
}
_serials = count(1)


def event(kind: str, at: float = 0, **changes: object) -> dict:
    """Build a typed ``kind`` event ``at`` seconds after ``NOON``, deriving ``event_date`` from its timestamp."""
    event_time = NOON + timedelta(seconds=at)
    fields = {name: _DEFAULT_VALUES.get(name) for name in model.declared_fields(kind)}
    event_id = f"00000000-0000-4000-8000-{next(_serials):012d}"
    fields.update(
        event_id=event_id,
        event_type=kind,
        event_timestamp=event_time,
        event_date=event_time.date(),
    )
    return fields | changes


login = partial(event, model.LOGIN)
start = partial(event, model.START)
prompt = partial(event, model.PROMPT)
response = partial(event, model.RESPONSE)
feedback = partial(event, model.FEEDBACK)
close = partial(event, model.CLOSE)


def to_event_json(fields: Mapping) -> str:
    """Serialize an event to the JSON payload a producer would send."""
    return json.dumps(fields, default=lambda value: value.isoformat())


def as_bronze(fields: Mapping) -> dict:
    """Convert an event to a Bronze row. Source file names are numbered in call order."""
    string_fields = {
        name: None if value is None else str(value)
        for name, value in json.loads(to_event_json(fields)).items()
    }
    return {
        "source_file": f"{next(_serials):08d}.json",
        **string_fields,
        "event_date": fields["event_date"],
    }


def create_arrow_table(schema: TableSchema, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table with the given schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def create_df(
    spark: SparkSession, schema: TableSchema, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the given schema."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def create_silver_df(spark: SparkSession, *events: Mapping) -> DataFrame:
    """Create a Silver DataFrame from events."""
    return create_df(spark, SILVER_SCHEMA, events)


def create_bronze_df(spark: SparkSession, *events: Mapping) -> DataFrame:
    """Create a Bronze DataFrame from events."""
    return create_df(spark, BRONZE_SCHEMA, map(as_bronze, events))


def make_landing_row(name: str, content: str, day: date = DAY) -> dict:
    """Build the row for a single landing file."""
    return {"source_file": name, "event_date": day, "file_content": content}


def create_landing_df(spark: SparkSession, contents: Mapping[str, str]) -> DataFrame:
    """Create a single-day landing DataFrame from a mapping of file names to contents."""
    return create_df(
        spark,
        LANDING_SCHEMA,
        [make_landing_row(name, content) for name, content in contents.items()],
    )


def write_landing_files(
    root: str, day: date | str, contents: Mapping[str, str | bytes]
) -> None:
    """Write files to the landing directory for ``day``."""
    landing_dir = Path(root) / str(day)
    landing_dir.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (landing_dir / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )


def write_parquet(path: Path, schema: TableSchema, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows in order as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples (scalars for a single column), sorted with nulls first."""
    rows = [tuple(row.values()) for row in collect_records(df.select(*columns))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows
