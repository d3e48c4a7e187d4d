"""Bronze-to-Silver transforms: deduplicate events within each day, validate them and cast their types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokentide.functions.sql import literal, named_columns, concat_matching_names, is_in
from tokentide.functions.text_forms import parse_as_type
from tokentide.operators.dedup import first_per_key
from tokentide.schema import events
from tokentide.schema.amendments import NO_AMENDMENTS, Amendments
from tokentide.schema.events import FIELD_TYPES, types_requiring

EVENT_KEY = ["event_id", "event_date"]
DEDUP_ORDER = ["event_type", "source_file"]
IS_VALID = "reject_reason IS NULL"

_COUNT_COLUMN_BY_TYPE = {
    events.LOGIN: "logins",
    events.START: "starts",
    events.PROMPT: "prompts",
    events.RESPONSE: "responses",
    events.FEEDBACK: "feedback_events",
    events.CLOSE: "closes",
}


def deduplicate_and_validate(
    bronze_df: DataFrame, amendments: Amendments = NO_AMENDMENTS
) -> DataFrame:
    """Return the first row per event and day, with its failing fields and ``reject_reason``.

    Duplicates are dropped even if the first row is invalid. Deduplication must not depend on the
    validation rules, or a rule change would silently change an event's values.
    """
    return first_per_key(
        with_validation_errors(bronze_df, amendments), EVENT_KEY, DEDUP_ORDER
    )


def with_validation_errors(
    bronze_df: DataFrame, amendments: Amendments = NO_AMENDMENTS
) -> DataFrame:
    """Apply schema amendments and annotate every row with its failing fields and ``reject_reason``.

    The reason is projected through ``inline`` to block predicate pushdown. A filter on it would
    otherwise repeat all the checks, and the optimizer would spend minutes inferring constraints from them.
    """
    invalid_enum_conditions = {
        name: f"NOT {is_in(name, values)}" for name, values in amendments.enums.items()
    }
    missing_conditions = {
        name: f"{is_in('event_type', types_requiring(name))} AND {parse_as_type(name, dtype)} IS NULL"
        for name, dtype in FIELD_TYPES.items()
        if types_requiring(name)
    }
    flagged_df = _with_amended_fields(bronze_df, amendments).selectExpr(
        "*",
        f"{concat_matching_names(invalid_enum_conditions)} AS invalid_enums",
        f"{concat_matching_names({'event_type': 'event_type IS NULL', **missing_conditions})} AS missing_fields",
    )
    reason = """CASE WHEN invalid_enums IS NOT NULL THEN 'invalid_enum'
                     WHEN missing_fields IS NOT NULL THEN 'missing_required' END"""
    return flagged_df.selectExpr(
        "*", f"inline(array(struct({reason} AS reject_reason)))"
    )


def cast_to_silver_schema(
    validated_df: DataFrame, amendments: Amendments = NO_AMENDMENTS
) -> DataFrame:
    """Cast string columns to the Silver schema. Malformed values become null."""
    return validated_df.selectExpr(
        *(
            f"{parse_as_type(name, dtype)} AS {name}"
            for name, dtype in amendments.silver_layout.items()
        )
    )


def get_valid_events(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, cast to the Silver schema."""
    return cast_to_silver_schema(validated_df.filter(IS_VALID))


def get_rejected_events(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, preserving their raw values."""
    return validated_df.filter(f"NOT {IS_VALID}")


def count_validation_outcomes(
    bronze_df: DataFrame, validated_df: DataFrame
) -> DataFrame:
    """Count duplicate, rejected and valid Bronze rows per day, breaking valid rows down by event type."""
    input_counts = bronze_df.groupBy("event_date").agg(
        *named_columns(rows_in="count(*)")
    )
    outcome_exprs = {
        "enum_rejects": "count_if(reject_reason = 'invalid_enum')",
        "required_rejects": "count_if(reject_reason = 'missing_required')",
        "rows_out": f"count_if({IS_VALID})",
        **{
            name: f"count_if({IS_VALID} AND event_type = '{event_type}')"
            for event_type, name in _COUNT_COLUMN_BY_TYPE.items()
        },
    }
    outcome_counts = validated_df.groupBy("event_date").agg(
        *named_columns(first_copies="count(*)", **outcome_exprs)
    )
    return input_counts.join(outcome_counts, "event_date").selectExpr(
        "event_date",
        "rows_in",
        "rows_in - first_copies AS duplicates_dropped",
        *outcome_exprs,
    )


def _with_amended_fields(bronze_df: DataFrame, amendments: Amendments) -> DataFrame:
    """Populate added and aliased fields from the unknown keys that Bronze stores in ``extra_fields``."""
    keys_by_field = {name: [name] for name in amendments.added_fields}
    for alias, name in amendments.other_names.items():
        keys_by_field.setdefault(name, []).append(alias)
    columns = {}
    for name, keys in keys_by_field.items():
        lookup_exprs = (
            f"from_json(extra_fields, 'map<string, string>')[{literal(key)}]"
            for key in keys
        )
        columns[name] = F.expr(
            f"coalesce({name if name in FIELD_TYPES else 'NULL'}, {', '.join(lookup_exprs)})"
        )
    return bronze_df.withColumns(columns) if columns else bronze_df
