"""Billing: charge each response once, at the rates effective at its event time, and build monthly statements.

A response is booked in the month it first arrived, so late-arriving data never changes a closed
month. Charges are exact decimals, rounded per response to millionths of a dollar.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokentide.functions import events as event
from tokentide.functions.exact import micros_to_usd, usd_to_micros, total
from tokentide.functions.sql import named_columns, is_in
from tokentide.functions.utc import day_of
from tokentide.operators.dedup import deduplicate_events
from tokentide.runtime import stored
from tokentide.sources.day_table import DaySource, MonthTable

_RATE_TYPE = "decimal(17,9)"
_AMOUNT_TYPE = "decimal(38,6)"

_USAGE_SCHEMA = {
    "event_id": "string",
    "event_date": "date",
    "event_timestamp": "timestamp",
    "user_id": "string",
    "model_name": "string",
    "prompt_token_count": "bigint",
    "response_token_count": "bigint",
    "estimated_cost_usd": "double",
}
_CHARGES_SCHEMA = {
    **_USAGE_SCHEMA,
    "booked_month": "date",
    "usage_month": "date",
    "input_usd_per_1k": _RATE_TYPE,
    "output_usd_per_1k": _RATE_TYPE,
    "charged_usd": _AMOUNT_TYPE,
}
_STATEMENT_KEY = {
    "user_id": "string",
    "booked_month": "date",
    "usage_month": "date",
    "model_name": "string",
}
_STATEMENTS_SCHEMA = {
    **_STATEMENT_KEY,
    "requests": "bigint",
    "unpriced_requests": "bigint",
    "charged_usd": _AMOUNT_TYPE,
    "reported_usd": "double",
}


@dataclass(frozen=True)
class Ledger:
    """The ``charges`` and ``statements`` tables under a common root path."""

    spark: SparkSession
    path: str

    @property
    def charges(self) -> MonthTable:
        """The rates and charge for each response. The charge is null if a timestamp, rate or token count is missing."""
        return MonthTable(
            self.spark, f"{self.path}/charges", _CHARGES_SCHEMA, sort_by=["user_id"]
        )

    @property
    def statements(self) -> MonthTable:
        """The totals per user, booking month, usage month and model."""
        return MonthTable(
            self.spark,
            f"{self.path}/statements",
            _STATEMENTS_SCHEMA,
            sort_by=["user_id"],
        )


def book_usage(
    silver: DaySource, rates: DataFrame, path: str, month: date | None = None
) -> DataFrame:
    """Overwrite the ledger at ``path`` for one month, or all months in Silver, and return their statements.

    ``rates`` has any number of periods per model, each from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
    """
    ledger = Ledger(rates.sparkSession, path)
    periods = validate_rate_periods(rates)
    days = [
        day for day in silver.days() if month is None or day.replace(day=1) <= month
    ]
    months = {day.replace(day=1) for day in (days if month is None else [month])}

    booked_month = "trunc(event_date, 'month')"
    is_billable = f"{event.IS_RESPONSE} AND {is_in(booked_month, months)}"
    # Deduplicate against earlier days too, so that no event is charged twice.
    responses = deduplicate_events(silver.read(days), list(_USAGE_SCHEMA), is_billable)
    join_condition = "model_name = model AND event_timestamp >= valid_from AND (event_timestamp >= valid_to) IS NOT TRUE"
    charge_milli_usd = """CAST(prompt_token_count AS DECIMAL(19)) * input_usd_per_1k
        + CAST(response_token_count AS DECIMAL(19)) * output_usd_per_1k"""
    charges = responses.join(periods, F.expr(join_condition), "left").select(
        "*",
        *named_columns(
            booked_month=booked_month,
            usage_month=f"trunc({day_of('event_timestamp')}, 'month')",
            charged_usd=f"CAST(round(({charge_milli_usd}) * 1000, 0) * 0.000001 AS {_AMOUNT_TYPE})",
        ),
    )
    ledger.charges.replace(charges, months)

    totals = named_columns(
        requests="count(*)",
        unpriced_requests="count_if(charged_usd IS NULL)",
        charged_usd=total("charged_usd"),
        reported_usd=micros_to_usd(total(usd_to_micros("estimated_cost_usd"))),
    )
    ledger.statements.replace(
        ledger.charges.read(months).groupBy(*_STATEMENT_KEY).agg(*totals), months
    )
    return ledger.statements.read(months)


def validate_rate_periods(rates: DataFrame) -> DataFrame:
    """Return the periods with decimal rates, materialized for size statistics. Raise if any overlap or are invalid."""
    decimal_casts = {
        name: f"CAST({name} AS {_RATE_TYPE})"
        for name in ("input_usd_per_1k", "output_usd_per_1k")
    }
    periods = stored(
        rates.select(
            "valid_from",
            "valid_to",
            *named_columns(model="model_name", **decimal_casts),
        )
    )
    periods_with_next = periods.selectExpr(
        "*",
        "lead(valid_from) OVER (PARTITION BY model ORDER BY valid_from) AS next_from",
    )
    is_invalid = """valid_from IS NULL OR valid_to <= valid_from
        OR next_from IS NOT NULL AND (valid_to IS NULL OR valid_to > next_from)"""
    if invalid_row := periods_with_next.filter(is_invalid).select("model").first():
        raise ValueError(
            f"The rates of {invalid_row.model!r} have a period that overlaps another or has no proper span."
        )
    return periods
