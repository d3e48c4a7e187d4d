"""Small helpers for writing Spark SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

LiteralValue = str | int | float | date | None


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``agg`` or ``select`` from ``name=expression`` pairs."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def literal(value: LiteralValue) -> str:
    """Format a value as a SQL literal. Datetimes must be timezone-aware."""
    match value:
        case None:
            return "NULL"
        case datetime():
            return f"TIMESTAMP'{value.isoformat()}'"
        case date():
            return f"DATE'{value.isoformat()}'"
        case float():
            return f"double('{float(value)!r}')"
        case int():
            return str(value)
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def literal_list(values: Iterable[LiteralValue]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def is_in(value: str, choices: Iterable[LiteralValue]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``choices`` is empty."""
    in_list = literal_list(choices)
    return f"{value} IN ({in_list})" if in_list else "false"


def only_if(condition: str, value: str) -> str:
    """Return ``value`` where ``condition`` is true and null otherwise, so that aggregates skip non-matching rows."""
    return f"IF({condition}, {value}, NULL)"


def case_when(
    value: str, cases: Mapping[LiteralValue, str], otherwise: str = "NULL"
) -> str:
    """Build a ``CASE`` expression that maps ``value`` to the matching expression in ``cases``."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {result}" for key, result in cases.items()
    )
    return f"CASE {value} {branches} ELSE {otherwise} END"


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Return the names whose condition is true as a sorted, comma-separated string, or null if none match."""
    name_exprs = ", ".join(
        only_if(conditions[name], literal(name)) for name in sorted(conditions)
    )
    return f"nullif(concat_ws(',', {name_exprs}), '')"
