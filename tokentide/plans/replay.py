"""Quarantine replay: repair quarantined files and merge their events into Silver."""

from datetime import date

from pyspark.sql import DataFrame

from tokentide.layers.bronze import repair_files
from tokentide.plans.admission import ADDED, INVALID
from tokentide.plans.merge import take_delivery
from tokentide.runtime import stored
from tokentide.sources.lake import Lake
from tokentide.sources.run_log import StageRun, new_run_id

RESTORED = "restored"
UNREPAIRABLE = "unrepairable"


def replay_quarantine(lake: Lake, target_date: date | None = None) -> DataFrame:
    """Replay quarantined files for one day or all days, and return the outcome for each file.

    Repaired events are merged before the quarantine is overwritten with the unrepairable and invalid
    files, so an interrupted replay loses no data and is safe to retry. Run ``refresh_gold``
    afterwards to update Gold.
    """
    run = StageRun("replay", new_run_id(), target_date)
    days = lake.quarantine.days(run.target_days)
    repairs_df = stored(repair_files(lake.quarantine.read(days)))
    merge_results_df = take_delivery(
        lake, repairs_df.filter("repair IS NOT NULL"), RESTORED, run
    )
    outcomes_df = merge_results_df.unionByName(
        repairs_df.filter("repair IS NULL").selectExpr("*", f"'{UNREPAIRABLE}' AS fate")
    )
    if days:
        lake.quarantine.replace(
            outcomes_df.filter(f"fate IN ('{UNREPAIRABLE}', '{INVALID}')"), days
        )
    outcome_expr = f"IF(fate = '{ADDED}', '{RESTORED}', fate) AS outcome"
    return outcomes_df.selectExpr(
        "event_date", "original_filename", "repair", "event_id", outcome_expr
    )
