"""Helpers for generating bulk synthetic events and measuring a job's input and shuffle volume."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tokentide.runtime import stored

BULK_EVENT_COUNT = 60_000

# Incompressible bytes per event, so a full-row shuffle writes at least this much per row.
NOISE_BYTES = 128


def replicate_event(template_df: DataFrame, first_id: int = 0) -> DataFrame:
    """Replicate an event ``BULK_EVENT_COUNT`` times across 100 users, with unique event and server IDs."""
    ids_df = template_df.sparkSession.range(first_id, first_id + BULK_EVENT_COUNT, 1, 2)
    events_df = ids_df.crossJoin(template_df.hint("broadcast")).selectExpr(
        "* EXCEPT (id, event_id, user_id, server_id)",
        "string(id) AS event_id",
        "string(id % 100) AS user_id",
        "sha2(string(id), 512) || sha2(string(-id), 512) AS server_id",
    )
    return stored(events_df)


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the number of shuffle bytes its tasks write."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


def measure_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the number of rows its tasks read from files. A cached batch counts as one row."""
    jvm_context = spark.sparkContext._jsc.sc()
    empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def iter_stages_latest_first():
        jvm_context.listenerBus().waitUntilEmpty()
        return (
            jvm_context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )

    baseline_stage_id = iter_stages_latest_first().next().stageId()
    job()
    rows_read, stages = 0, iter_stages_latest_first()
    while stages.hasNext() and (stage := stages.next()).stageId() > baseline_stage_id:
        rows_read += stage.inputRecords()
    return rows_read
