"""Entry points that run each analytics query against a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from tokentide.analytics import (
    conversations,
    cost,
    feedback,
    latency,
    reliability,
    sessions,
    sketches,
    users,
)
from tokentide.runtime import create_scratch_dir
from tokentide.sources.extracts import open_extract, read_extract, read_silver


def token_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each response's cost from the price table, alongside its reported cost."""
    return cost.token_cost(
        read_silver(spark, data_dir), read_extract(spark, data_dir, "model_prices")
    )


def cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by cost to show how concentrated it is among the top users."""
    return cost.cost_concentration(read_silver(spark, data_dir))


def cost_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each model's daily cost change into request volume and cost-per-request effects."""
    return cost.cost_change(read_silver(spark, data_dir))


def cost_spike_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the models, users and regions that contributed most to each daily cost spike."""
    return cost.cost_spike_drilldown(read_silver(spark, data_dir))


def cost_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cost by subscription tier (free, pro or enterprise) as of event time."""
    return cost.cost_by_tier(read_silver(spark, data_dir))


def latency_stages_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean latency per model and hour of day, split into queue, inference and overhead time."""
    return latency.latency_stages_by_hour(read_silver(spark, data_dir))


def latency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily mean latency, seven-day rolling mean and fitted slope."""
    return latency.latency_trend(read_silver(spark, data_dir))


def latency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours when a region's median latency was far above its baseline for that hour of day."""
    return latency.latency_anomalies(read_silver(spark, data_dir))


def generation_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time to first token and tokens per second for successful responses, per model and instance type."""
    return latency.generation_speed(read_silver(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per hour."""
    return sessions.peak_concurrency(read_silver(spark, data_dir))


def server_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rates and latency per server, region and instance type."""
    return reliability.server_health(read_silver(spark, data_dir))


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's failures by status and error code, with affected users and wasted cost."""
    return reliability.error_breakdown(read_silver(spark, data_dir))


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group nearby hours with high failure rates into incidents per region."""
    return reliability.error_incidents(read_silver(spark, data_dir))


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model version's success rate and latency with the previous version's."""
    return reliability.model_version_comparison(
        read_extract(spark, data_dir, "legacy_events")
    )


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users and failed logins, overall and by tier, device and country."""
    return users.daily_active_users(read_silver(spark, data_dir))


def segment_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prompts, tokens and cost by the tier, device and country of the session's login."""
    return users.segment_usage(read_silver(spark, data_dir))


def tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's subscription history as validity periods (SCD Type 2)."""
    return users.tier_history(read_silver(spark, data_dir))


def login_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed logins by client and reason, to distinguish client bugs from credential errors."""
    return users.login_failures(read_silver(spark, data_dir))


def failed_login_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of failed logins per user and flag those closely followed by a successful login."""
    return users.failed_login_streaks(read_silver(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for each weekly cohort of new users."""
    return users.retention_cohorts(read_silver(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions reaching each funnel stage: login, conversation start, prompt, answer and feedback."""
    return sessions.session_funnel(read_silver(spark, data_dir))


def session_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sessions into threads linked by resumed conversations."""
    return sessions.session_threads(read_silver(spark, data_dir))


def conversation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each conversation's turns, tokens, cost and outcome across days and sessions."""
    return conversations.conversation_rollup(read_silver(spark, data_dir))


def prompt_response_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each conversation's prompts with the responses that follow them."""
    return conversations.prompt_response_turns(read_silver(spark, data_dir))


def resumed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often conversations are resumed each day and how long they were idle."""
    return conversations.resumed_conversations(
        read_extract(spark, data_dir, "legacy_events")
    )


def conversation_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of each conversation outcome from each state."""
    return conversations.conversation_outcome_odds(read_silver(spark, data_dir))


def feedback_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feedback volume and ratings across models."""
    return feedback.feedback_by_model(read_silver(spark, data_dir))


def feedback_by_prompt_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feedback by prompt category to identify the worst-rated categories."""
    return feedback.feedback_by_prompt_category(read_silver(spark, data_dir))


def rater_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model ratings adjusted for each user's rating bias."""
    return feedback.rater_adjusted_scores(read_silver(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and all-time latency percentiles per model from stored daily sketches."""
    sketch_table = sketches.get_latency_sketch_table(spark, create_scratch_dir(spark))
    sketches.refresh_latency_sketches(
        open_extract(spark, data_dir, "silver_events"), sketch_table
    )
    return sketches.estimate_latency_percentiles(sketch_table)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for every day from stored daily sketches."""
    sketch_table = sketches.get_user_sketch_table(spark, create_scratch_dir(spark))
    sketches.refresh_user_sketches(
        open_extract(spark, data_dir, "silver_events"), sketch_table
    )
    return sketches.estimate_active_users(sketch_table)


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's heavy-hitter users by approximate request count."""
    return sketches.heavy_users(read_silver(spark, data_dir))
