"""Command-line interface. Each job's arguments are derived from its function signature."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import UnionType

from pyspark.sql import SparkSession

from tallyforge.plans.choices.scoring import run_choice_evaluation
from tallyforge.plans.choices.training import run_choice_training
from tallyforge.plans.demand.direction import run_direction_model
from tallyforge.plans.demand.forecast import run_demand_forecast
from tallyforge.plans.films.catalogue import run_catalogue_import
from tallyforge.plans.films.features import run_film_features
from tallyforge.plans.films.pages import (
    run_page_extraction,
    run_raw_film_export,
    run_review_extraction,
)
from tallyforge.plans.forum.quality import run_search_quality
from tallyforge.plans.forum.search import run_search, run_search_indexing
from tallyforge.plans.frames.annotations import run_annotation_load
from tallyforge.plans.frames.comparison import run_clustering_comparison
from tallyforge.plans.frames.segmentation import run_segmentation
from tallyforge.plans.matches.outcomes import run_outcome_model
from tallyforge.plans.patients.studies import run_treatment_study
from tallyforge.plans.patients.survival import (
    run_survival_classifier,
    run_survival_cross_validation,
)
from tallyforge.plans.payments import jobs as payments
from tallyforge.plans.payments.end_to_end import run_end_to_end
from tallyforge.plans.pictures.classifier import run_picture_classifier
from tallyforge.plans.polls.jobs import run_poll_reports
from tallyforge.plans.ratings.models import run_model_comparison, run_recommender
from tallyforge.plans.ratings.tuning import run_booster_search
from tallyforge.plans.reviews.growing import run_active_learning, run_pseudo_labelling
from tallyforge.plans.reviews.supervised import (
    run_embedding_comparison,
    run_score_models,
)
from tallyforge.session import build_session, local_session
from tallyforge.sources.tables import write_table
from tallyforge.streaming.ingestion import run_ingestion
from tallyforge.streaming.lateness import close_topic
from tallyforge.streaming.live_volume import run_live_volume
from tallyforge.streaming.monitor import run_monitor


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> int:
    """Write the result of a query, named AREA.QUERY such as payments.top_merchants, as a Parquet table."""
    area, _, query = name.partition(".")
    package = (
        "tallyforge.streaming" if area == "streaming" else f"tallyforge.plans.{area}"
    )
    return write_table(
        pkgutil.resolve_name(f"{package}.queries:{query}")(spark, data_dir), output
    )


JOBS = {
    "ingest": run_ingestion,
    "monitor": run_monitor,
    "live-volume": run_live_volume,
    "close-topic": close_topic,
    "load-archive": payments.load_archive,
    "expire-archive": payments.expire_archive,
    "commission-reports": payments.run_commission_reports,
    "pattern-reports": payments.run_pattern_reports,
    "rollups": payments.run_rollups,
    "merchant-reports": payments.run_merchant_reports,
    "business-hours": payments.run_business_hours_report,
    "payments-end-to-end": run_end_to_end,
    "extract-films": run_page_extraction,
    "extract-reviews": run_review_extraction,
    "export-raw-films": run_raw_film_export,
    "import-catalogue": run_catalogue_import,
    "film-features": run_film_features,
    "review-models": run_score_models,
    "compare-review-embeddings": run_embedding_comparison,
    "pseudo-label": run_pseudo_labelling,
    "active-learning": run_active_learning,
    "recommend": run_recommender,
    "search-boosters": run_booster_search,
    "compare-rating-models": run_model_comparison,
    "treatment-study": run_treatment_study,
    "survival": run_survival_classifier,
    "cross-validate-survival": run_survival_cross_validation,
    "forecast-demand": run_demand_forecast,
    "demand-direction": run_direction_model,
    "match-outcomes": run_outcome_model,
    "poll-reports": run_poll_reports,
    "index-forum": run_search_indexing,
    "search-forum": run_search,
    "search-quality": run_search_quality,
    "train-choices": run_choice_training,
    "evaluate-choices": run_choice_evaluation,
    "classify-pictures": run_picture_classifier,
    "load-annotations": run_annotation_load,
    "segment-frames": run_segmentation,
    "compare-clusterings": run_clustering_comparison,
    "query": run_query,
}


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


# Arguments of any other type, such as a model loader, are passed as MODULE:NAME.
ARGUMENT_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: _parse_timestamp,
}


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    _spark, *parameters = inspect.signature(job).parameters.values()
    for param in parameters:
        arg_type = param.annotation
        arg_type = arg_type.__args__[0] if isinstance(arg_type, UnionType) else arg_type
        flag = "--" + param.name.replace("_", "-")
        converter = ARGUMENT_PARSERS.get(arg_type, pkgutil.resolve_name)
        if param.default is param.empty:
            parser.add_argument(param.name, type=converter)
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(flag, type=converter, default=param.default)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyforge")
    parser.add_argument(
        "--local", action="store_true", help="size the session for this one machine"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        _add_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its report (usually row counts per output table) as JSON."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyforge").setLevel(logging.INFO)
    session_factory = local_session if options.pop("local") else build_session
    report = JOBS[name](session_factory(f"tallyforge {name}"), **options)
    if report is not None:
        print(json.dumps(report))
