"""Ridge regression on two crossed factors: one offset per rater and one per item.

Given the item offsets, each rater's offset has a closed form. Substituting it leaves a linear
system in the item offsets alone, regardless of the number of raters.
"""

from pyspark.sql import DataFrame

from tokentide.functions.sql import literal, named_columns
from tokentide.runtime import checkpoint

_TOLERANCE = 1e-11


def fit_item_offsets(rating_stats: DataFrame, penalty: float) -> DataFrame:
    """Fit the ``offset`` per ``item`` that minimises squared error plus ``penalty`` times squared offsets.

    ``rating_stats`` has one row per ``rater`` and ``item``, with the observation count ``n`` and the
    sum of centred values ``excess``. It is read once per iteration, so it should be checkpointed.
    The solver is Jacobi-preconditioned conjugate gradient. Its vectors are DataFrames with one row
    per item, so it scales to any number of items.
    """
    state = checkpoint(
        _sum_rater_residuals(rating_stats, "excess", penalty).selectExpr(
            "item",
            "diagonal",
            "0D AS offset",
            "net AS residual",
            "net / diagonal AS direction",
        )
    )
    residual_norm_sq = _sum(state, "residual * residual / diagonal")
    convergence_threshold = residual_norm_sq * _TOLERANCE**2
    while residual_norm_sq > convergence_threshold:
        matvec_df = _sum_rater_residuals(
            rating_stats.join(state, "item"),
            "n * direction",
            penalty,
            "offset",
            "residual",
            "direction",
        )
        state = checkpoint(
            matvec_df.selectExpr("*", f"net + {penalty}D * direction AS image")
        )
        step_size = residual_norm_sq / _sum(state, "direction * image")
        state = state.selectExpr(
            "item",
            "diagonal",
            f"offset + {literal(step_size)} * direction AS offset",
            f"residual - {literal(step_size)} * image AS residual",
            "direction",
        )
        previous_norm_sq = residual_norm_sq
        residual_norm_sq = _sum(state, "residual * residual / diagonal")
        state = state.selectExpr(
            "* EXCEPT (direction)",
            f"residual / diagonal + {literal(residual_norm_sq / previous_norm_sq)} * direction AS direction",
        )
    return state.select("item", "offset")


def _sum_rater_residuals(
    rating_stats: DataFrame, value: str, penalty: float, *item_columns: str
) -> DataFrame:
    """Sum ``value`` per item after subtracting the rater offsets.

    Each rater's window partition has at most one row per item, regardless of their rating count.
    """
    rater_offset = f"sum({value}) OVER (PARTITION BY rater) / (sum(n) OVER (PARTITION BY rater) + {penalty}D)"
    return (
        rating_stats.select("*", *named_columns(rater_offset=rater_offset))
        .groupBy("item", *item_columns)
        .agg(
            *named_columns(
                net=f"sum({value} - n * rater_offset)", diagonal=f"sum(n) + {penalty}D"
            )
        )
    )


def _sum(df: DataFrame, value: str) -> float:
    return df.selectExpr(f"coalesce(sum({value}), 0)").first()[0]
