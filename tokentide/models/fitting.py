"""Shared feature engineering and model training helpers."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokentide.functions.sql import literal, named_columns
from tokentide.runtime import run_concurrently

CATEGORY_HASH_BUCKETS = 1 << 16

_RESTARTS = 4
_PRIOR_OBSERVATIONS = 2


def log_size(amount: str) -> str:
    """Return a SQL expression for ``ln(1 + amount)``, treating null and negative values as 0."""
    return f"log1p(greatest({amount}, 0))"


def standardise_features(train_df: DataFrame, amounts: Sequence[str]) -> list[str]:
    """Return each expression standardised to zero mean and unit variance over ``train_df``."""
    moments = train_df.selectExpr(
        *(f"struct(avg({amount}), stddev_pop({amount}))" for amount in amounts)
    ).first()
    return [
        f"({amount} - {literal(mean)}) / {literal(stddev or 1.0)}"
        for amount, (mean, stddev) in zip(amounts, moments)
    ]


def with_features(
    rows: DataFrame,
    amounts: Sequence[str],
    categories: Sequence[str] = (),
    slots: int = CATEGORY_HASH_BUCKETS,
) -> DataFrame:
    """Add a ``features`` vector from the non-null numeric ``amounts`` and one-hot encoded string ``categories``.

    Every categorical value, however rare, is hashed into one of ``slots`` buckets of a sparse vector.
    No vocabulary is collected, no value is dropped, and the cost is independent of cardinality.
    """
    if not categories:
        values = ", ".join(f"double({amount})" for amount in amounts)
        return rows.withColumn("features", array_to_vector(F.expr(f"array({values})")))
    numeric_cols = {
        f"amount_{index}": f"double({amount})" for index, amount in enumerate(amounts)
    }
    categorical_cols = {
        f"{name}_label": f"coalesce(concat('=', {name}), 'null')" for name in categories
    }
    hasher = FeatureHasher(
        inputCols=[*numeric_cols, *categorical_cols],
        outputCol="features",
        numFeatures=slots,
    )
    return hasher.transform(
        rows.select("*", *named_columns(**numeric_cols, **categorical_cols))
    ).drop(*numeric_cols, *categorical_cols)


def with_probability(
    rows: DataFrame,
    train_df: DataFrame,
    label_col: str,
    amounts: Sequence[str],
    categories: Sequence[str] = (),
) -> DataFrame:
    """Fit a logistic regression on the checkpointed ``train_df`` and add the ``probability`` of a boolean label.

    If the training data does not contain both classes, no model is fitted and every row gets the
    smoothed base rate.
    """
    n_examples, n_positives = train_df.selectExpr(
        "count(*)", f"count_if({label_col})"
    ).first()
    if n_positives in (0, n_examples):
        return rows.selectExpr(
            "*", f"{literal((n_positives + 1) / (n_examples + 2))} AS probability"
        )
    add_features = partial(
        with_features,
        amounts=standardise_features(train_df, amounts),
        categories=categories,
    )
    estimator = LogisticRegression(
        regParam=_PRIOR_OBSERVATIONS / n_examples, standardization=False, tol=1e-4
    )
    model = estimator.fit(
        add_features(train_df).selectExpr("features", f"double({label_col}) AS label")
    )
    return model.transform(add_features(rows)).select(
        *rows.columns, vector_to_array("probability")[1].alias("probability")
    )


def with_cluster(
    features_df: DataFrame, n_clusters: int, prediction_col: str
) -> DataFrame:
    """Cluster the checkpointed ``features_df`` with k-means and replace ``features`` with the cluster id.

    A single run can converge to a poor local optimum, so the lowest-cost of several seeded runs is used.
    The row solver is used because it handles having fewer distinct points than clusters.
    """
    if features_df.isEmpty():
        return features_df.selectExpr("* EXCEPT (features)", f"0 AS {prediction_col}")
    estimators = [
        KMeans(
            k=n_clusters,
            seed=seed,
            maxIter=30,
            tol=1e-2,
            solver="row",
            predictionCol=prediction_col,
        )
        for seed in range(_RESTARTS)
    ]
    models = run_concurrently(
        features_df.sparkSession,
        [partial(estimator.fit, features_df) for estimator in estimators],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
