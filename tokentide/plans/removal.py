"""Removal: delete users who opted out of analytics from Silver and Gold, and exclude them from future loads."""

from pyspark.sql import DataFrame

from tokentide.functions.sql import named_columns
from tokentide.operators.calendar import collect_days
from tokentide.plans.admission import admit_additions
from tokentide.plans.aggregate import refresh_gold
from tokentide.sources.day_table import DayTable
from tokentide.sources.lake import Lake
from tokentide.sources.run_log import StageRun, new_run_id


def remove_users(lake: Lake, users: DataFrame) -> DataFrame:
    """Remove every listed ``user_id`` from Silver and Gold, and return the removed row counts per day.

    The removal list is persisted first, so all later cleaning and merging applies it. Only affected partitions
    are rewritten. The Bronze, additions and quarantine tables preserve the raw input and are not modified.
    """
    lake.removed_users.add(users)
    return enforce_removals(lake)


def enforce_removals(lake: Lake) -> DataFrame:
    """Delete any remaining Silver and Gold data for users on the removal list. This is idempotent."""
    lake = lake.current()

    def find_rows_to_remove(table: DayTable) -> DataFrame:
        return table.read().join(lake.removed_users.lookup(), "user_id", "left_semi")

    def rewrite_partitions(table: DayTable, affected_df: DataFrame) -> None:
        if days := collect_days(affected_df):
            # Rows are read from the table's own date partitions and stay grouped by day unless the join shuffles.
            in_place = (
                True if table.is_bulky and lake.removed_users.is_small() else None
            )
            table.replace(
                lake.removed_users.exclude(table.read(days)),
                days,
                record_empty_days=True,
                in_place=in_place,
            )

    metric_columns = named_columns(
        metric="'removed_rows'", label="'all'", metric_value="count(*)"
    )
    removed_counts = (
        find_rows_to_remove(lake.silver).groupBy("event_date").agg(*metric_columns)
    )
    run_metrics = lake.runs.record(StageRun("remove", new_run_id()), removed_counts)
    rewrite_partitions(lake.silver, run_metrics)
    # Another user's merged event may have been skipped because it shared an ID with a now-deleted row.
    admit_additions(lake, collect_days(run_metrics))
    refresh_gold(lake)
    # Imported Gold may have no Silver data to rebuild from. Keep its totals but delete the removed users' rows.
    rewrite_partitions(
        lake.gold["user_activity"], find_rows_to_remove(lake.gold["user_activity"])
    )
    return run_metrics
