"""Parse landing files into Bronze rows and tag invalid files with a quarantine reason.

Only structure is validated here. Values remain raw strings, and rows are not deduplicated.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame

from tokentide.functions.sql import (
    case_when,
    literal,
    named_columns,
    concat_matching_names,
    is_in,
    only_if,
)
from tokentide.operators.strict_json import (
    field_text,
    has_key,
    is_string,
    parse_json_strict,
)
from tokentide.schema.events import ENVELOPE_KEYS, FIELD_TYPES
from tokentide.schema.legacy import VERSION_1_KEYS, VERSION_2_KEYS
from tokentide.schema.tables import to_ddl

KeyMap = Mapping[str, Sequence[str]]

IS_ACCEPTED = "quarantine_reason IS NULL"
IS_QUARANTINED = "quarantine_reason IS NOT NULL"

# Repair strategies for quarantined files, least invasive first: leave unchanged, append the closing
# brace lost in a truncated upload, or strip everything after the last closing brace.
_REPAIRS = {
    "none": "refused.original_content",
    "closed": "concat(refused.original_content, '}')",
    "trimmed": "regexp_extract(refused.original_content, '(?s)^.*[}]', 0)",
}


def filter_json_files(files: DataFrame) -> DataFrame:
    """Keep only ``.json`` landing files, excluding temporary and backup files."""
    return files.filter("endswith(source_file, '.json')")


def parse_events(files: DataFrame) -> DataFrame:
    """Parse each file into ``fields`` and set ``quarantine_reason`` unless it holds a single complete event."""
    return (
        parse_json_strict(files, "file_content")
        .selectExpr(
            "*",
            f"{only_if('fields IS NOT NULL', _missing_envelope_keys(VERSION_2_KEYS))} AS missing_keys",
        )
        .selectExpr(
            "* EXCEPT (is_json)",
            """CASE WHEN NOT is_json AND NOT is_valid_utf8(file_content) THEN 'invalid_utf8'
                    WHEN NOT is_json THEN 'malformed_json'
                    WHEN fields IS NULL THEN 'not_an_object'
                    WHEN missing_keys IS NOT NULL THEN 'missing_keys' END AS quarantine_reason""",
        )
    )


def screen_files(files: DataFrame) -> DataFrame:
    """Validate files as version 2 events, adding the Bronze columns and any quarantine reason."""
    parsed_df = parse_events(files).selectExpr(
        "*", f"{_extract_undeclared_fields(VERSION_2_KEYS)} AS extra_fields"
    )
    events_df = parsed_df.selectExpr(
        "* EXCEPT (fields)",
        f"{only_if(IS_ACCEPTED, _extract_declared_fields(VERSION_2_KEYS))} AS v2",
    )
    return events_df.selectExpr("* EXCEPT (v2)", *_bronze_columns(v2=VERSION_2_KEYS))


def screen_mixed_versions(files: DataFrame) -> DataFrame:
    """Validate files like ``screen_files``, but using each file's declared major schema version.

    Version 1 fields are mapped to their version 2 names. Unknown versions are quarantined, since
    their fields cannot be interpreted. Missing values are not imputed: version 1 prompts have no
    category and its responses no cost, so cleaning rejects them. ``layers.legacy`` supplies both fields.
    """

    def dispatch_by_version(build_expr: Callable[[KeyMap], str]) -> str:
        return case_when(
            "major",
            {"1.": build_expr(VERSION_1_KEYS), "2.": build_expr(VERSION_2_KEYS)},
        )

    major_version = only_if(
        is_string("schema_version"), f"left({field_text('schema_version')}, 2)"
    )
    validated_df = (
        parse_json_strict(files, "file_content")
        .selectExpr("* EXCEPT (is_json)", f"{major_version} AS major")
        .selectExpr(
            "*", f"{dispatch_by_version(_missing_envelope_keys)} AS missing_keys"
        )
        .selectExpr(
            "*",
            """CASE WHEN fields IS NULL THEN 'unreadable'
                    WHEN (major IN ('1.', '2.')) IS NOT TRUE THEN 'UNKNOWN_SCHEMA_VERSION'
                    WHEN missing_keys IS NOT NULL THEN 'missing_keys' END AS quarantine_reason""",
            f"{dispatch_by_version(_extract_undeclared_fields)} AS extra_fields",
        )
    )
    events_df = validated_df.selectExpr(
        "* EXCEPT (fields, major)",
        f"IF(major = '1.', {_extract_declared_fields(VERSION_1_KEYS)}, NULL) AS v1",
        f"IF(major = '2.', {_extract_declared_fields(VERSION_2_KEYS)}, NULL) AS v2",
    )
    return events_df.selectExpr(
        "* EXCEPT (v1, v2)", *_bronze_columns(v1=VERSION_1_KEYS, v2=VERSION_2_KEYS)
    )


def repair_files(quarantined_df: DataFrame) -> DataFrame:
    """Add the first successful ``repair`` and the recovered event's fields to each quarantined file.

    These columns are null if no repair succeeds. Each repair is attempted only where all earlier ones failed.
    """
    files_df = quarantined_df.selectExpr(
        "event_date",
        "original_filename AS source_file",
        "struct(* EXCEPT (event_date)) AS refused",
        "string(NULL) AS repair",
    )
    for repair_name, repair_expr in _REPAIRS.items():
        parsed_df = parse_events(
            files_df.select(
                "*", *named_columns(file_content=only_if("repair IS NULL", repair_expr))
            )
        )
        first_successful_repair = (
            f"coalesce(repair, {only_if(IS_ACCEPTED, literal(repair_name))})"
        )
        files_df = parsed_df.select(
            "event_date",
            "source_file",
            "refused",
            *named_columns(repair=first_successful_repair),
        )
    validated_df = screen_files(
        files_df.select("*", *named_columns(file_content=case_when("repair", _REPAIRS)))
    )
    return validated_df.selectExpr(
        "* EXCEPT (refused, file_content, quarantine_reason, missing_keys)", "refused.*"
    )


def compute_ingest_metrics(validated_df: DataFrame) -> DataFrame:
    """Compute daily counts of scanned files, accepted files by event type and quarantined files by reason."""
    outcomes_df = validated_df.selectExpr(
        "event_date",
        f"{IS_ACCEPTED} AS accepted",
        "coalesce(quarantine_reason, event_type) AS kind",
    )
    metrics_df = (
        outcomes_df.groupBy("event_date", "accepted", "kind")
        .count()
        .selectExpr(
            "event_date",
            """stack(5,
            'files_scanned', 'all', count,
            'bronze_rows', 'all', IF(accepted, count, 0),
            'bronze_files', 'all', IF(accepted, 1L, 0L),
            'quarantined_files', 'all', IF(accepted, 0, count),
            IF(accepted, 'events_by_type', 'errors_by_type'), kind, count
        ) AS (metric, label, metric_value)""",
        )
    )
    return metrics_df.groupBy("event_date", "metric", "label").agg(
        *named_columns(metric_value="sum(metric_value)")
    )


def _missing_envelope_keys(version: KeyMap) -> str:
    return concat_matching_names(
        {key: f"NOT {has_key(key)}" for name in ENVELOPE_KEYS for key in version[name]}
    )


def _extract_declared_fields(version: KeyMap) -> str:
    """Extract a version's declared keys as a struct of strings. Strings are unescaped; other values remain JSON."""
    return f"from_json(file_content, '{to_ddl(dict.fromkeys(_get_declared_keys(version), 'string'))}')"


def _extract_undeclared_fields(version: KeyMap) -> str:
    """Serialise fields outside the schema as a JSON object to avoid data loss in Bronze."""
    is_declared = is_in("key", _get_declared_keys(version))
    return f"nullif(to_json(map_filter(fields, (key, value) -> NOT {is_declared})), '{{}}')"


def _get_declared_keys(version: KeyMap) -> list[str]:
    return [key for keys in version.values() for key in keys]


def _bronze_columns(**key_maps: KeyMap) -> Iterator[str]:
    """Coalesce each field across the version structs. ``event_date`` comes from the directory, not the payload."""
    for name in FIELD_TYPES:
        source_fields = ", ".join(
            f"{struct_name}.{key}"
            for struct_name, key_map in key_maps.items()
            for key in key_map[name]
        )
        yield f"coalesce({source_fields}) AS {'payload_event_date' if name == 'event_date' else name}"
    yield "bigint(octet_length(file_content)) AS file_bytes"
