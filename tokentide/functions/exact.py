"""Deterministic arithmetic that is independent of row order and partitioning.

Money is summed in whole microdollars (millionths of a dollar) and means are rounded half away from zero
from exact quotients, so results are reproducible across runs and clusters.

No value that Silver accepts can fail a job or be dropped from a sum. Microdollars are stored as doubles,
which are exact up to nine billion dollars per amount and keep 15 significant digits beyond that. Integer
totals that would overflow are clamped to the bigint range.
"""

_LIMB_BASE = 1_000_000_000
_MAX_BIGINT = 2**63 - 1


def usd_to_micros(usd: str) -> str:
    """Convert dollars to whole microdollars. Amounts outside the bigint range have no fraction to round."""
    return f"coalesce(double(try_cast({usd} * 1e6 + signum({usd}) / 2 AS BIGINT)), {usd} * 1e6)"


def micros_to_usd(amount_micros: str) -> str:
    """Convert microdollars to dollars."""
    return f"(CAST({amount_micros} AS DOUBLE) / 1e6)"


def total(value: str) -> str:
    """Sum the non-null values, returning 0 if there are none."""
    return f"coalesce(sum({value}), 0)"


def overflow_safe_sum(value: str, weight: str = "1") -> str:
    """Compute an exact, optionally weighted integer sum that does not overflow on extreme values.

    The high and low digits are summed as two separate integers and combined into a decimal once
    per group, which is several times faster than summing decimals.
    """
    high_sum = f"sum({value} div {_LIMB_BASE} * {weight})"
    low_sum = f"sum({value} % {_LIMB_BASE} * {weight})"
    return f"(CAST({high_sum} AS DECIMAL(19, 0)) * {_LIMB_BASE} + {low_sum})"


def clamp_to_bigint(value: str) -> str:
    """Cast a whole number of any size to bigint, clamping out-of-range values."""
    return f"coalesce(try_cast({value} AS BIGINT), bigint(signum(double({value}))) * {_MAX_BIGINT})"


def clamped_sum(value: str) -> str:
    """Sum the non-null integers and clamp to the bigint range, returning null if there are none."""
    return clamp_to_bigint(overflow_safe_sum(value))


def clamped_sum_or_zero(value: str) -> str:
    """Sum the non-null integers and clamp to the bigint range, returning 0 if there are none."""
    return f"coalesce({clamped_sum(value)}, 0)"


def ratio(numerator: str, denominator: str) -> str:
    """Compute an unrounded ratio, or null if the denominator is zero."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def percent(numerator: str, denominator: str) -> str:
    """Compute an unrounded percentage, or null if the denominator is zero."""
    return ratio(f"100D * ({numerator})", denominator)


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Round an exact quotient to ``scale`` decimal places. The numerator must have at most two decimal places."""
    quotient = f"try_divide(try_cast({numerator} AS DECIMAL(26, 2)), CAST({denominator} AS DECIMAL(19, 0)))"
    return f"coalesce(double(round({quotient}, {scale})), round({ratio(numerator, denominator)}, {scale}))"


def prorate(amount: str, numerator: str, denominator: str) -> str:
    """Round ``amount * numerator / denominator`` to the nearest whole number.

    The result is exact whenever ``amount`` is. ``denominator`` must be positive.
    """
    product = (
        f"try_cast({amount} AS DECIMAL(19, 0)) * CAST({numerator} AS DECIMAL(15, 0))"
    )
    exact_share = f"(2 * {product} + bigint(sign({product})) * {denominator}) div (2 * {denominator})"
    approx_share = f"double({amount}) * ({numerator}) / {denominator}"
    return (
        f"coalesce(IF(abs({approx_share}) < 1e18, {exact_share}, NULL), {approx_share})"
    )


def rounded_percent(numerator: str, denominator: str, scale: int) -> str:
    """Compute one count as a percentage of another, rounded to ``scale`` decimal places."""
    return rounded_ratio(f"100 * ({numerator})", denominator, scale)


def rounded_mean(value: str, scale: int) -> str:
    """Compute the mean of the non-null integers, rounded to ``scale`` decimal places."""
    return rounded_ratio(overflow_safe_sum(value), f"count({value})", scale)


def rounded_dollars(amount_micros: str, scale: int) -> str:
    """Convert microdollars to dollars, rounded to ``scale`` decimal places."""
    rounded_usd = (
        f"round(try_cast({amount_micros} AS DECIMAL(19, 0)) * 0.000001, {scale})"
    )
    return f"coalesce(double({rounded_usd}), {micros_to_usd(amount_micros)})"
