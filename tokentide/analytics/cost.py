"""Where the money goes and why it moves."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tokentide.functions import events as event
from tokentide.functions.exact import (
    micros_to_usd,
    usd_to_micros,
    percent,
    prorate,
    total,
)
from tokentide.functions.sql import literal, named_columns, is_in, only_if
from tokentide.operators.dimensions import unpivot_dimensions
from tokentide.operators.sequences import (
    detect_skewed_keys,
    sum_over_key,
    lag_non_null,
    apply_ordered_windows,
    apply_sliced_windows,
    assign_range_slices,
    sum_preceding,
)

SPIKE_THRESHOLD_PERCENT = 120
SPIKE_DIMENSIONS = ("model_name", "user_id", "server_region")
MAX_SPIKE_CONTRIBUTORS = 5

_ONE_DAY = timedelta(days=1)


def aggregate_cost_by(events: DataFrame, *keys: str) -> DataFrame:
    """The number of ``requests`` and their ``cost_micros`` per key, whatever their status."""
    responses = events.filter(event.IS_RESPONSE)
    return responses.groupBy(*keys).agg(
        *named_columns(requests="count(*)", cost_micros=total(event.COST_MICROS))
    )


def token_cost(events: DataFrame, prices: DataFrame) -> DataFrame:
    """Each response's price by the rate list beside its reported cost; null for an unlisted model."""
    priced = event.list_price_micros("prompt_token_count", "response_token_count")
    return (
        events.filter(event.IS_RESPONSE)
        .join(prices, "model_name", "left")
        .selectExpr("*", f"{priced} AS priced_micros")
        .selectExpr(
            "event_date",
            "event_id",
            "model_name",
            f"{micros_to_usd('priced_micros')} AS priced_cost_usd",
            "estimated_cost_usd",
            f"{micros_to_usd(usd_to_micros('estimated_cost_usd') + ' - priced_micros')} AS difference_usd",
        )
    )


def cost_concentration(events: DataFrame) -> DataFrame:
    """Every user ranked by cost, with their own and the cumulative share of the total."""
    users = aggregate_cost_by(events, "user_id").selectExpr(
        "*", "-cost_micros AS dearest_first"
    )
    order = ["dearest_first", "user_id"]
    ranked = apply_sliced_windows(
        assign_range_slices(users, order),
        [],
        order,
        users_before=sum_preceding("1"),
        cost_before=sum_preceding("cost_micros"),
        all_cost=sum_over_key("cost_micros"),
    )
    return ranked.selectExpr(
        "user_id",
        "requests",
        f"{micros_to_usd('cost_micros')} AS cost_usd",
        "users_before + 1 AS cost_rank",
        f"{percent('cost_micros', 'all_cost')} AS share_pct",
        f"{percent('cost_before + cost_micros', 'all_cost')} AS cumulative_share_pct",
    )


def cost_change(events: DataFrame) -> DataFrame:
    """Each model's change in cost from one calendar day to the next, split into volume and unit price.

    The volume effect is what the change in requests would have cost at the earlier day's price
    per request; the unit effect is the rest.
    """
    daily = aggregate_cost_by(events, "model_name", "event_date")
    calendar = daily.selectExpr("sequence(min(event_date), max(event_date))").scalar()
    # A model's history has one entry per calendar day at most, however busy the model is.
    histories = daily.groupBy("model_name").agg(
        *named_columns(
            history="map_from_entries(collect_list(struct(event_date, struct(requests, cost_micros))))"
        )
    )
    paired = (
        histories.withColumn("calendar", calendar)
        .selectExpr("*", "explode(slice(calendar, 2, size(calendar))) AS event_date")
        .selectExpr(
            "event_date",
            "model_name",
            "coalesce(history[event_date].requests, 0) AS requests",
            "coalesce(history[event_date].cost_micros, 0) AS cost",
            "coalesce(history[event_date - 1].requests, 0) AS earlier_requests",
            "coalesce(history[event_date - 1].cost_micros, 0) AS earlier_cost",
        )
    )
    change = "(cost - earlier_cost)"
    at_earlier_price = prorate(
        "earlier_cost", "requests - earlier_requests", "earlier_requests"
    )
    volume_effect = f"IF(earlier_requests = 0, {change}, {at_earlier_price})"
    day_change = f"sum({change}) OVER (PARTITION BY event_date)"
    return paired.selectExpr(
        "event_date",
        "model_name",
        "requests",
        f"{micros_to_usd('cost')} AS cost_usd",
        f"{micros_to_usd(change)} AS change_usd",
        f"{micros_to_usd(volume_effect)} AS volume_effect_usd",
        f"{micros_to_usd(f'{change} - {volume_effect}')} AS unit_effect_usd",
        f"{percent(day_change, 'sum(earlier_cost) OVER (PARTITION BY event_date)')} AS day_change_pct",
        f"{percent(change, day_change)} AS share_of_change_pct",
    )


def cost_by_tier(events: DataFrame) -> DataFrame:
    """Each day's users, requests and cost by the tier that the user was on at the time of the response.

    That is the tier of their last good login at or before it, in any session and on any day, so a
    lost login leaves no gap and an upgrade does not rewrite the past. It is null if there is none.
    """
    states_tier = f"{event.IS_SUCCESSFUL_LOGIN} AND event_timestamp IS NOT NULL"
    timeline = events.filter(f"{event.IS_RESPONSE} OR {states_tier}").selectExpr(
        "user_id",
        *event.EVENT_ORDER,
        f"{event.IS_RESPONSE} AS is_response",
        f"{only_if(states_tier, 'subscription_tier')} AS stated_tier",
        f"{event.COST_MICROS} AS cost_micros",
    )
    attributed = apply_ordered_windows(
        timeline,
        "user_id",
        ["event_timestamp", "is_response", "event_id", "event_date"],
        detect_skewed_keys(timeline, "user_id"),
        subscription_tier=lag_non_null("stated_tier"),
    )
    return (
        attributed.filter("is_response")
        .groupBy("event_date", "subscription_tier")
        .agg(
            *named_columns(
                users="count(DISTINCT user_id)",
                requests="count(*)",
                cost_usd=micros_to_usd(total("cost_micros")),
            )
        )
        .selectExpr("*", "cost_usd / users AS cost_per_user_usd")
    )


def cost_spike_drilldown(
    events: DataFrame,
    spike_percent: int = SPIKE_THRESHOLD_PERCENT,
    top: int = MAX_SPIKE_CONTRIBUTORS,
) -> DataFrame:
    """For each day that cost ``spike_percent`` of the day before or more, who and what added the most."""
    increases = _get_spike_increases(events, spike_percent)
    compared_days = sorted({*increases, *(day - _ONE_DAY for day in increases)})
    compared = events.filter(
        f"{event.IS_RESPONSE} AND {is_in('event_date', compared_days)}"
    ).selectExpr(
        *SPIKE_DIMENSIONS,
        f"""stack(2, event_date, {event.COST_MICROS}, 0D,
                     event_date + 1, 0D, {event.COST_MICROS}) AS (spike_day, cost, earlier_cost)""",
    )
    segments = (
        unpivot_dimensions(
            compared.filter(is_in("spike_day", increases)), SPIKE_DIMENSIONS
        )
        .groupBy("spike_day", "dimension", "segment")
        .agg(*named_columns(cost=total("cost"), earlier_cost=total("earlier_cost")))
    )
    # The filter on the rank becomes a group limit, so each task forwards only its own top segments.
    rank = "row_number() OVER (PARTITION BY spike_day, dimension ORDER BY cost - earlier_cost DESC, segment NULLS LAST)"
    leaders = (
        segments.filter("cost > earlier_cost")
        .selectExpr("*", f"{rank} AS place")
        .filter(f"place <= {top}")
    )
    entries = ", ".join(
        f"{literal(day)}, {literal(increase)}" for day, increase in increases.items()
    )
    day_increase = f"CAST(map({entries}) AS MAP<DATE, DOUBLE>)[spike_day]"
    return leaders.selectExpr(
        "spike_day AS event_date",
        "dimension",
        "place AS driver_rank",
        "segment",
        f"{micros_to_usd('cost')} AS cost_usd",
        f"{micros_to_usd('earlier_cost')} AS previous_cost_usd",
        f"{micros_to_usd('cost - earlier_cost')} AS increase_usd",
        f"{percent('cost - earlier_cost', day_increase)} AS share_pct",
    )


def _get_spike_increases(events: DataFrame, spike_percent: int) -> dict[date, float]:
    """How much more than the day before each spike cost. Known up front, the days prune the scan."""
    totals = {
        row.event_date: row.cost_micros
        for row in aggregate_cost_by(events, "event_date").collect()
    }
    earlier = {day: totals.get(day - _ONE_DAY, 0) for day in sorted(totals)}
    return {
        day: totals[day] - before
        for day, before in earlier.items()
        if before > 0 and totals[day] * 100 >= before * spike_percent
    }
