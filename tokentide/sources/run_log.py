"""Run log with the start time, duration and metrics of every completed stage."""

import logging
import re
import time
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tokentide import filesystem
from tokentide.functions.sql import literal
from tokentide.operators.small_tables import create_literal_df
from tokentide.schema.tables import RUN_LOG_SCHEMA, to_ddl
from tokentide.sources.day_table import Days

logger = logging.getLogger(__name__)


def new_run_id() -> str:
    """Generate a run ID that sorts by start time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"


@dataclass(frozen=True)
class StageRun:
    """A single execution of a pipeline stage, timed from creation."""

    stage: str
    run_id: str
    target_date: date | None = None
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    _clock_at_start: float = field(default_factory=time.monotonic)

    @property
    def target_days(self) -> Days:
        """The days to process, or ``None`` for all days."""
        return None if self.target_date is None else [self.target_date]

    def elapsed_seconds(self) -> float:
        """Return the seconds elapsed since the stage started."""
        return time.monotonic() - self._clock_at_start


@dataclass(frozen=True)
class RunLog:
    """A log with one directory per run and stage. Each is written last and doubles as a completion marker."""

    spark: SparkSession
    path: str

    def record(self, run: StageRun, metrics_df: DataFrame) -> DataFrame:
        """Write metrics (``event_date, metric, label, metric_value``) and return the stored log rows."""
        duration_seconds = run.elapsed_seconds()
        log_df = metrics_df.selectExpr(
            f"{literal(run.run_id)} AS run_id",
            f"{literal(run.stage)} AS stage",
            f"{literal(run.started_at)} AS started_at",
            f"{literal(duration_seconds)} AS duration_seconds",
            f"date({literal(run.target_date)}) AS target_date",
            "event_date",
            "metric",
            "label",
            "metric_value",
        )
        log_df.write.mode("overwrite").parquet(self._folder(run.run_id, run.stage))
        logger.info(
            "Stage %s of run %s took %.1f s", run.stage, run.run_id, duration_seconds
        )
        return self.stage_record(run.run_id, run.stage)

    def is_finished(self, run_id: str, stage: str) -> bool:
        """Return whether the run has completed the stage."""
        return filesystem.exists(self.spark, f"{self._folder(run_id, stage)}/_SUCCESS")

    def stage_record(self, run_id: str, stage: str) -> DataFrame:
        """Read the log rows for one stage of a run. The result is empty if the stage had nothing to process."""
        return self._read(self._folder(run_id, stage))

    def run_record(self, run_id: str) -> DataFrame:
        """Read the log rows for all stages of a run."""
        return self._read(self._folder(run_id))

    def history(self) -> DataFrame:
        """Read the log rows for all runs."""
        return self._read(self.path)

    def _folder(self, *names: str) -> str:
        for name in names:
            if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
                raise ValueError(
                    f"{name!r} cannot name a run: use letters, digits, '.', '-' and '_'."
                )
        return "/".join((self.path, *names))

    def _read(self, path: str) -> DataFrame:
        if not filesystem.exists(self.spark, path):
            return create_literal_df(self.spark, RUN_LOG_SCHEMA)
        return (
            self.spark.read.schema(to_ddl(RUN_LOG_SCHEMA))
            .option("recursiveFileLookup", "true")
            .parquet(path)
        )
