"""Run a job, report, audit or analysis on a data lake, from a shell or from spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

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
from tokentide.audits import delivery, producers
from tokentide.audits.reconcile import reconcile_layers
from tokentide.layers.bronze import screen_mixed_versions
from tokentide.models.churn import measure_churn, score_churn
from tokentide.models.dissatisfaction import (
    measure_dissatisfaction,
    score_dissatisfaction,
)
from tokentide.models.evaluation import publish
from tokentide.models.forecast import forecast_cost, measure_forecast
from tokentide.models.latency import measure_latency, score_latency
from tokentide.models.segments import user_segments
from tokentide.models.themes import comment_themes
from tokentide.operators.calendar import create_days_df
from tokentide.plans.aggregate import aggregate, refresh_gold
from tokentide.plans.amend import backfill_schema
from tokentide.plans.clean import clean
from tokentide.plans.compact import LandingArchive, compact_landing
from tokentide.plans.export import export_json
from tokentide.plans.ingest import ingest
from tokentide.plans.ledger import book_usage
from tokentide.plans.load import load, rebuild_days
from tokentide.plans.merge import merge_delivery
from tokentide.plans.migrate import migrate
from tokentide.plans.publish import publish_gold
from tokentide.plans.refile import refile
from tokentide.plans.removal import remove_users
from tokentide.plans.replay import replay_quarantine
from tokentide.plans.take_over import import_store
from tokentide.reports import daily, events, loads, ranges
from tokentide.runtime import build_session
from tokentide.schema.amendments import Amendments
from tokentide.schema.legacy import LEGACY_EVENTS_SCHEMA
from tokentide.schema.tables import (
    BRONZE_SCHEMA,
    MODEL_PRICES_SCHEMA,
    RATE_HISTORY_SCHEMA,
    USERS_SCHEMA,
)
from tokentide.sources.day_table import DaySource
from tokentide.sources.extracts import Extract
from tokentide.sources.lake import DAYS_PER_PASS, open_lake
from tokentide.sources.run_log import new_run_id

Result = DataFrame | list[date]
Command = Callable[..., Result]

JOBS = (load, ingest, clean, aggregate, publish_gold, book_usage)
MAINTENANCE_JOBS = (
    merge_delivery,
    replay_quarantine,
    refresh_gold,
    rebuild_days,
    remove_users,
    backfill_schema,
    import_store,
    migrate,
    compact_landing,
    export_json,
    refile,
)
REPORTS = (
    daily.available_dates,
    daily.model_perf_day,
    daily.top_users_day,
    daily.conversation_stats_day,
    daily.prompt_analytics_day,
    daily.feedback_summary_day,
    daily.feedback_categories_day,
    ranges.daily_kpis,
    ranges.model_reliability,
    ranges.model_perf_trend,
    ranges.user_activity_trend,
    ranges.feedback_trend,
    events.latency_heatmap,
    events.feedback_latency,
    events.recent_events,
    events.recent_feedback,
    loads.data_quality,
    loads.run_history,
)
AUDITS = (
    reconcile_layers,
    producers.contract_check,
    producers.schema_drift,
    producers.field_profile,
    delivery.late_arrivals,
    delivery.redelivery_audit,
    delivery.conversation_integrity,
)
ANALYSES = (
    cost.cost_change,
    cost.cost_concentration,
    cost.cost_spike_drilldown,
    cost.cost_by_tier,
    latency.latency_stages_by_hour,
    latency.latency_trend,
    latency.latency_anomalies,
    latency.generation_speed,
    reliability.server_health,
    reliability.error_breakdown,
    reliability.error_incidents,
    users.daily_active_users,
    users.segment_usage,
    users.tier_history,
    users.login_failures,
    users.failed_login_streaks,
    users.retention_cohorts,
    sketches.heavy_users,
    sessions.session_funnel,
    sessions.session_threads,
    sessions.peak_concurrency,
    conversations.conversation_rollup,
    conversations.prompt_response_turns,
    conversations.conversation_outcome_odds,
    feedback.feedback_by_model,
    feedback.feedback_by_prompt_category,
    feedback.rater_adjusted_scores,
)
EXTRACT_ANALYSES = (
    cost.token_cost,
    reliability.model_version_comparison,
    conversations.resumed_conversations,
)
MODELS = (
    user_segments,
    score_dissatisfaction,
    score_latency,
    score_churn,
    forecast_cost,
    comment_themes,
)

# Holdout evaluation function for each predictive model.
_MODEL_EVALUATORS = {
    score_dissatisfaction: measure_dissatisfaction,
    score_latency: measure_latency,
    score_churn: measure_churn,
    forecast_cost: measure_forecast,
}

_LAYERS = ("landing", "bronze", "silver", "gold", "quarantine")

# Parameters that receive a layer as a DataFrame, mapped to the layer name.
_LAYER_PARAMETERS = {"files": "landing", "bronze": "bronze", "events": "silver"}

# Parameters that receive an external table, given as a Parquet path, mapped to its schema.
_EXTRACT_PARAMETERS = {
    "delivery": BRONZE_SCHEMA,
    "legacy": LEGACY_EVENTS_SCHEMA,
    "prices": MODEL_PRICES_SCHEMA,
    "rates": RATE_HISTORY_SCHEMA,
    "users": USERS_SCHEMA,
}

_DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# Remaining command-line parameters, mapped to their flag and argparse settings.
_OPTIONS = {
    "target_date": (
        "--date",
        {**_DATE, "help": "the one day to process (default: all)"},
    ),
    "day": ("--date", {**_DATE, "help": "the day to show"}),
    "days": (
        "--dates",
        {**_DATE, "nargs": "+", "help": "the days to process (default: all)"},
    ),
    "month": (
        "--month",
        {**_DATE, "help": "a day of the one month to book (default: all)"},
    ),
    "first": ("--from", {**_DATE, "help": "the first day"}),
    "last": ("--to", {**_DATE, "help": "the last day"}),
    "cutoff": ("--cutoff", {**_DATE, "help": "the last day to learn from"}),
    "holdout_from": (
        "--holdout-from",
        {**_DATE, "help": "the first day to score instead of learning from it"},
    ),
    "limit": ("--limit", {"type": int, "help": "how many rows to list"}),
    "event_type": ("--event-type", {"help": "list only this type"}),
    "path": ("--path", {"help": "the folder to write"}),
    "old_silver_root": (
        "--old-silver-root",
        {"help": "the folder of <day>/events.parquet files"},
    ),
    "old_gold_root": (
        "--old-gold-root",
        {"help": "the folder of <day>/<table>.parquet files"},
    ),
    "change": (
        "--change",
        {
            "type": lambda path: Amendments.from_json(Path(path).read_bytes()),
            "help": "a JSON file with added_fields, other_names and added_values",
        },
    ),
    "run_id": (
        "--run-id",
        {"help": "the run's name; give a stopped load's to resume it"},
    ),
    "screen": (
        "--mixed-versions",
        {
            "action": "store_const",
            "const": screen_mixed_versions,
            "help": "also accept version 1 events",
        },
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and print or save its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tokentide").setLevel(logging.INFO)
    spark = spark or build_session()
    result = _run_command(spark, args)
    if isinstance(result, list):
        result = create_days_df(spark, result)
    if evaluator := _MODEL_EVALUATORS.get(args.command):
        results_dir = (
            args.results or f"{args.root}/models/{args.command.__name__}/{new_run_id()}"
        )
        published = publish(result, evaluator, results_dir)
        print(f"Scores and held-out quality are in {results_dir}")
        print(
            *(f"{name}: {value}" for name, value in published.quality.items()), sep="\n"
        )
        result = published.scores
    if args.output:
        result.write.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, using its docstring for help and its signature for options."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--root", required=True, help="the store's folder")
    for layer in _LAYERS:
        common_parser.add_argument(f"--{layer}-root", help=f"default: ROOT/{layer}")
    common_parser.add_argument(
        "--bundles",
        action="store_true",
        help="also read each line of the landed .jsonl files",
    )
    common_parser.add_argument(
        "--days-per-pass",
        type=int,
        default=DAYS_PER_PASS,
        help="how many days to load at a time",
    )
    common_parser.add_argument(
        "--output", help="write the whole result to this new folder instead of printing"
    )
    common_parser.add_argument(
        "--format",
        choices=["parquet", "json"],
        default="parquet",
        help="the format of --output",
    )
    common_parser.add_argument(
        "--show", type=int, default=100, help="how many rows to print"
    )

    parser = argparse.ArgumentParser(prog="tokentide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (
        *JOBS,
        *MAINTENANCE_JOBS,
        *REPORTS,
        *AUDITS,
        *ANALYSES,
        *EXTRACT_ANALYSES,
        *MODELS,
    ):
        description = inspect.getdoc(command)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            command.__name__,
            parents=[common_parser],
            help=summary,
            description=description,
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
        if command in _MODEL_EVALUATORS:
            subparser.add_argument(
                "--results",
                help="a new folder for scores and quality (default: in ROOT/models)",
            )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Command) -> None:
    for name, parameter in inspect.signature(command).parameters.items():
        if name in _OPTIONS:
            flag, settings = _OPTIONS[name]
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                dest=name,
                required=required,
                default=parameter.default,
                **settings,
            )
        elif name in _EXTRACT_PARAMETERS:
            parser.add_argument(
                f"--{name}",
                required=True,
                metavar="PATH",
                help="a Parquet file or folder",
            )
        elif name in _LAYER_PARAMETERS:
            for bound, default in (("first", date.min), ("last", date.max)):
                flag, settings = _OPTIONS[bound]
                parser.add_argument(flag, dest=bound, default=default, **settings)


def _run_command(spark: SparkSession, args: argparse.Namespace) -> Result:
    layer_roots = {f"{layer}_root": getattr(args, f"{layer}_root") for layer in _LAYERS}
    lake = open_lake(
        spark,
        args.root,
        bundles=args.bundles,
        days_per_pass=args.days_per_pass,
        **layer_roots,
    )

    def read_date_range(source: DaySource) -> DataFrame:
        return source.read(
            [day for day in source.days() if args.first <= day <= args.last]
        )

    archive = LandingArchive(spark, f"{args.root}/archive")
    available_args = {
        "lake": lake,
        "landing": lake.landing,
        "silver": lake.silver,
        "archive": archive,
        **vars(args),
    }
    kwargs = {}
    for name in inspect.signature(args.command).parameters:
        if name in _LAYER_PARAMETERS:
            kwargs[name] = read_date_range(getattr(lake, _LAYER_PARAMETERS[name]))
        elif name in _EXTRACT_PARAMETERS:
            kwargs[name] = Extract(
                spark, available_args[name], _EXTRACT_PARAMETERS[name]
            ).read()
        elif name in available_args:
            kwargs[name] = available_args[name]
    return args.command(**kwargs)
