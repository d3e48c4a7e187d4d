"""Run each audit on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from tokentide.audits import producers
from tokentide.audits.reconcile import reconcile_layers
from tokentide.plans.load import rebuild_days
from tokentide.sources.extracts import read_extract, read_silver
from tokentide.sources.lake import create_scratch_lake


def contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event contract violations in Bronze by day, event type, field and rule."""
    return producers.contract_check(read_extract(spark, data_dir, "bronze_events"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added fields, removed fields and type changes in landing events, and when they were seen."""
    return producers.schema_drift(read_extract(spark, data_dir, "landing_files"))


def approx_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, length and approximate distinct count of each Bronze field by event type."""
    return producers.field_profile(read_extract(spark, data_dir, "bronze_events"))


def layer_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and Gold from Bronze in a scratch lake and reconcile the three layers by day."""
    lake = create_scratch_lake(spark, data_dir, bronze="bronze_events")
    rebuild_days(lake)
    return reconcile_layers(lake)
