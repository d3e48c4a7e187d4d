"""Evaluate model scores and persist them with their quality metrics."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tokentide.functions.exact import ratio, total
from tokentide.functions.sql import named_columns
from tokentide.operators.sequences import (
    apply_sliced_windows,
    assign_range_slices,
    sum_preceding,
)
from tokentide.operators.small_tables import create_literal_df

logger = logging.getLogger(__name__)

QualityMetrics = Mapping[str, float | None]


@dataclass(frozen=True)
class PublishedScores:
    """Persisted scores and their quality metrics on the holdout period."""

    scores: DataFrame
    quality: QualityMetrics


def publish(
    scores: DataFrame, evaluate: Callable[[DataFrame], QualityMetrics], output_dir: str
) -> PublishedScores:
    """Write the ``scores`` and ``quality`` tables to a new directory and log the metrics."""
    spark = scores.sparkSession
    scores.write.parquet(f"{output_dir}/scores")
    saved_scores = spark.read.schema(scores.schema).parquet(f"{output_dir}/scores")
    metrics = evaluate(saved_scores)
    create_literal_df(
        spark, {"measure": "string", "value": "double"}, list(metrics.items())
    ).write.parquet(f"{output_dir}/quality")
    logger.info("Held-out quality of %s: %s", output_dir, dict(metrics))
    return PublishedScores(saved_scores, metrics)


def compute_roc_auc(scores: DataFrame, label_col: str) -> QualityMetrics:
    """Compute the area under the ROC curve over the labelled rows. The AUC is null unless both classes are present.

    Rows are first aggregated by exact probability, and the groups are then ranked using range slices.
    """
    class_counts = (
        scores.filter(f"{label_col} IS NOT NULL")
        .groupBy("probability")
        .agg(
            *named_columns(
                positives=f"double(count_if({label_col}))",
                negatives=f"double(count_if(NOT {label_col}))",
            )
        )
    )
    ranked = apply_sliced_windows(
        assign_range_slices(class_counts, ["probability"]),
        [],
        ["probability"],
        outranked=sum_preceding("negatives"),
    )
    metric_cols = named_columns(
        labelled_rows=total("positives + negatives"),
        area_under_roc=ratio(
            "sum(positives * (outranked + negatives / 2))",
            "sum(positives) * sum(negatives)",
        ),
    )
    return ranked.select(*metric_cols).first().asDict()
