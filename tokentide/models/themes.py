"""Cluster feedback comments into themes and break them down by model."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame

from tokentide.functions import events as event
from tokentide.functions.exact import percent, ratio
from tokentide.functions.sql import named_columns
from tokentide.models.fitting import with_cluster
from tokentide.runtime import checkpoint

DEFAULT_THEMES = 5
KEYWORDS_PER_THEME = 6
WORD_HASH_BUCKETS = 1 << 13


def comment_themes(
    legacy: DataFrame, themes: int = DEFAULT_THEMES, slots: int = WORD_HASH_BUCKETS
) -> DataFrame:
    """Return one row per theme and model, with the theme's keywords and comment counts.

    ``lift`` is the theme's share of the model's comments divided by its share of all comments, so a
    value above 1 means it is overrepresented for that model. Comments with no tokens after stop word
    removal have a null theme, and those with no matching response have a null model. Only version 1
    events contain comments. Words are hashed into ``slots`` buckets.
    """
    comments = checkpoint(
        assign_themes(checkpoint(_tokenize_comments(legacy)), themes, slots)
    )
    theme_model_counts = comments.groupBy("theme", "model_id").agg(
        *named_columns(comments="count(*)")
    )
    theme_comments = "sum(comments) OVER (PARTITION BY theme)"
    model_share = percent("comments", "sum(comments) OVER (PARTITION BY model_id)")
    shares = theme_model_counts.withColumn(
        "all_comments", comments.selectExpr("count(*)").scalar()
    ).selectExpr(
        "*",
        f"{theme_comments} AS theme_comments",
        f"{model_share} AS share_of_model_pct",
    )
    return shares.join(_extract_keywords(comments), "theme", "left").selectExpr(
        "theme",
        "keywords",
        "theme_comments",
        "model_id",
        "comments",
        "share_of_model_pct",
        f"{ratio('share_of_model_pct', percent('theme_comments', 'all_comments'))} AS lift",
    )


def assign_themes(
    comments: DataFrame, themes: int, slots: int = WORD_HASH_BUCKETS
) -> DataFrame:
    """Add a ``theme`` column by running k-means on L2-normalised TF-IDF vectors of ``words``."""
    non_empty_comments = comments.filter("size(words) > 0")
    empty_comments = comments.filter("size(words) = 0").selectExpr(
        "*", "int(NULL) AS theme"
    )
    if non_empty_comments.isEmpty():
        return empty_comments
    tfidf_pipeline = Pipeline(
        stages=[
            HashingTF(
                inputCol="words", outputCol="present", numFeatures=slots, binary=True
            ),
            IDF(inputCol="present", outputCol="weights", minDocFreq=2),
            Normalizer(inputCol="weights", outputCol="features"),
        ]
    )
    features_df = tfidf_pipeline.fit(non_empty_comments).transform(non_empty_comments)
    return (
        with_cluster(features_df, themes, "theme")
        .select(*empty_comments.columns)
        .union(empty_comments)
    )


def _tokenize_comments(legacy: DataFrame) -> DataFrame:
    """Return each comment's distinct ``words``, excluding stop words, and the model it refers to."""
    response_models = (
        legacy.filter(event.IS_RESPONSE)
        .groupBy(*named_columns(response_event_id="event_id"))
        .agg(*named_columns(model_id="min(model_id)"))
    )
    comments = (
        legacy.filter(f"{event.IS_FEEDBACK} AND feedback_text IS NOT NULL")
        .distinct()
        .selectExpr(
            "response_event_id",
            r"array_distinct(regexp_extract_all(lower(feedback_text), r'[\p{L}\p{M}]{2,}', 0)) AS all_words",
        )
    )
    tokens_df = StopWordsRemover(
        inputCol="all_words", outputCol="words", caseSensitive=True
    ).transform(comments)
    return tokens_df.join(
        checkpoint(response_models), "response_event_id", "left"
    ).select("model_id", "words")


def _extract_keywords(comments: DataFrame) -> DataFrame:
    """Return each theme's top keywords: words that are frequent within it and rare elsewhere."""
    word_counts = (
        comments.selectExpr("theme", "explode(words) AS word")
        .groupBy("theme", "word")
        .count()
    )
    return (
        word_counts.selectExpr(
            "*", "count * pow(count / sum(count) OVER (PARTITION BY word), 2) AS weight"
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY theme ORDER BY weight DESC, word) AS place",
        )
        .filter(f"place <= {KEYWORDS_PER_THEME}")
        .groupBy("theme")
        .agg(
            *named_columns(
                keywords="array_join(array_sort(collect_list(struct(place, word))).word, ' ')"
            )
        )
    )
