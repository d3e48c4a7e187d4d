"""Audit producer data against the event schema: contract checks, schema drift and field profiling."""

from pyspark.sql import DataFrame

from tokentide.functions.sql import (
    case_when,
    literal_list,
    named_columns,
    is_in,
    only_if,
)
from tokentide.functions.text_forms import parse_as_type, requires_parsing, to_integer
from tokentide.layers.bronze import IS_ACCEPTED, filter_json_files, parse_events
from tokentide.operators.strict_json import field_text, is_string, json_kind
from tokentide.schema import events as model

_UUID_PATTERN = r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
_PROFILE_SKETCH_BITS = 14


def contract_check(bronze: DataFrame) -> DataFrame:
    """Count rows that violate their event type's data contract, per day, event type, field and rule.

    This is stricter than the cleaning step, which accepts invalid IDs, timestamps and ratings.
    """
    flags = ", ".join(
        only_if(condition, f"'{field}:{rule}'")
        for (field, rule), condition in _build_violation_conditions().items()
    )
    # Violation combinations have low cardinality, so count rows per combination before exploding.
    combination_counts = bronze.groupBy(
        "event_date", "event_type", *named_columns(faults=f"concat_ws(',', {flags})")
    ).count()
    return (
        combination_counts.selectExpr(
            "*", "explode(array_remove(split(faults, ','), '')) AS fault"
        )
        .groupBy(
            "event_date",
            "event_type",
            *named_columns(
                field_name="split_part(fault, ':', 1)",
                rule_name="split_part(fault, ':', 2)",
            ),
        )
        .agg(*named_columns(violations="sum(count)"))
    )


def _build_violation_conditions() -> dict[tuple[str, str], str]:
    """Map each (field, rule) pair to the SQL condition matching Bronze rows that violate it."""
    value_rules = {
        **{(name, "missing"): f"{name} IS NULL" for name in model.ENVELOPE_KEYS},
        ("event_id", "bad_uuid"): f"event_id NOT RLIKE r'{_UUID_PATTERN}'",
        **{
            (
                name,
                "bad_format",
            ): f"{name} IS NOT NULL AND {parse_as_type(name, data_type)} IS NULL"
            for name, data_type in model.FIELD_TYPES.items()
            if requires_parsing(data_type)
        },
        **{
            (name, "bad_enum"): f"NOT {is_in(name, values)}"
            for name, values in model.ENUMS.items()
        },
        ("rating_value", "out_of_range"): (
            f"{to_integer('rating_value')} NOT BETWEEN {model.MIN_RATING} AND {model.MAX_RATING}"
        ),
    }
    return {
        (
            "event_type",
            "unknown_type",
        ): f"({is_in('event_type', model.EVENT_TYPES)}) IS NOT TRUE",
        **{
            (
                name,
                "missing",
            ): f"{name} IS NULL AND {is_in('event_type', model.types_requiring(name))}"
            for name in model.FIELD_TYPES
            if model.types_requiring(name)
        },
        **{
            (
                name,
                rule,
            ): f"{condition} AND {is_in('event_type', model.types_declaring(name))}"
            for (name, rule), condition in value_rules.items()
            if name != "event_type"
        },
    }


def schema_drift(files: DataFrame) -> DataFrame:
    """Report unexpected, missing and wrongly typed fields in landed events, with first and last seen dates."""
    events = parse_events(filter_json_files(files)).filter(IS_ACCEPTED)
    raw_version = "from_json(file_content, 'schema_version string').schema_version"
    observed_schemas = events.selectExpr(
        "event_date",
        f"{field_text('event_type')} AS event_type",
        f"IF({is_string('schema_version')}, {field_text('schema_version')}, {raw_version}) AS schema_version",
        "map_keys(fields) AS keys",
        f"transform(map_values(fields), value -> {json_kind('value')}) AS kinds",
    ).filter(is_in("event_type", model.EVENT_TYPES))
    # Nearly all files share a few schemas, so compare keys once per schema rather than per file.
    schema_counts = observed_schemas.groupBy(
        "event_type", "schema_version", "keys", "kinds"
    ).agg(
        *named_columns(
            file_count="count(*)",
            first_day="min(event_date)",
            last_day="max(event_date)",
        )
    )

    declared_fields = case_when(
        "event_type",
        {
            event_type: f"array({literal_list(model.declared_fields(event_type))})"
            for event_type in model.EVENT_TYPES
        },
    )
    expected_type = (
        f"IF({is_in('field_name', model.NUMERIC_FIELDS)}, 'number', 'string')"
    )
    issue = f"""CASE WHEN NOT array_contains(declared, field_name) THEN 'unexpected'
                     WHEN kind IS NULL THEN 'absent'
                     WHEN kind NOT IN ('null', {expected_type}) THEN 'wrong_type' END"""
    return (
        schema_counts.selectExpr("*", f"{declared_fields} AS declared")
        .selectExpr("*", "explode(array_union(keys, declared)) AS field_name")
        .selectExpr(
            "*", "get(kinds, int(array_position(keys, field_name)) - 1) AS kind"
        )
        .groupBy(
            "event_type", "schema_version", "field_name", *named_columns(issue=issue)
        )
        .agg(
            *named_columns(
                file_count="sum(file_count)",
                first_day="min(first_day)",
                last_day="max(last_day)",
            )
        )
        .filter("issue IS NOT NULL")
    )


def field_profile(bronze: DataFrame) -> DataFrame:
    """Profile each field's null and empty counts, maximum length and approximate cardinality per event type.

    A single pass builds one HLL sketch per event type and field, with a standard error below 1%.
    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    fields = [
        name for name in model.FIELD_TYPES if name not in ("event_type", "event_date")
    ]

    def build_profile_expr(name: str) -> str:
        sketch = f"hll_sketch_agg({only_if(f'{name} IS NOT NULL', f'xxhash64({name})')}, {_PROFILE_SKETCH_BITS})"
        return f"""struct(
            '{name}' AS field_name,
            count(*) AS row_count,
            count(*) - count({name}) AS null_count,
            count_if({name} = '') AS empty_count,
            bigint(max(length({name}))) AS max_length,
            hll_sketch_estimate({sketch}) AS distinct_estimate)"""

    profiles = bronze.groupBy("event_type").agg(
        *named_columns(profiles=f"array({', '.join(map(build_profile_expr, fields))})")
    )
    return profiles.selectExpr("event_type", "inline(profiles)")
