"""Command-line interface. Each command maps to a job function, with options derived from its parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType
from typing import get_args

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from luresift.errors import JobError
from luresift.jobs import (
    calibration,
    chain,
    corpus,
    dashboard,
    explanations,
    families,
    hosts,
    inbox,
    new_words,
    promotion,
    registry,
    review_desk,
    reviews,
    risk,
    selection,
    sightings,
    training,
)
from luresift.plans.catalogue import discover_queries, run_query
from luresift.session import build_session
from luresift.streaming import (
    closed_hours,
    feed_ingest,
    hourly,
    live_feed,
    live_registry,
    new_texts,
    redeliveries,
    replay,
    scam_bursts,
    verdicts,
)

_log = logging.getLogger("luresift")

_COMMANDS: dict[str, Callable] = {
    "build-corpus": corpus.build,
    "train": training.train,
    "recheck": training.recheck,
    "families": families.group,
    "measure-leakage": families.measure_leakage,
    "audit-labels": families.audit_labels,
    "find-templates": families.find_templates,
    "judge-by-template": families.judge_by_template,
    "select-model": selection.select_model,
    "calibrate": calibration.calibrate,
    "score-calibrated": calibration.score,
    "triage": risk.triage,
    "estimate-prevalence": risk.estimate_prevalence,
    "watch-hosts": hosts.watch,
    "recall-links": hosts.recall_links,
    "match-spellings": new_words.match_spellings,
    "learn-neighbours": new_words.learn_neighbours,
    "analyze": inbox.analyze,
    "check": inbox.check_message,
    "highlight": explanations.highlight,
    "dashboard": dashboard.build,
    "chain": chain.run,
    "load-days": sightings.load_days,
    "sync-registry": registry.sync,
    "trace-registry": registry.trace,
    "propose-listings": registry.propose,
    "review-batch": review_desk.pick_batch,
    "settle-reviews": review_desk.settle,
    "merge-reviews": reviews.merge,
    "retrain": reviews.retrain,
    "promote": promotion.promote,
    "stream-verdicts": verdicts.start,
    "stream-hourly": hourly.start,
    "stream-live-registry": live_registry.start,
    "stream-closed-hours": closed_hours.start,
    "close-day": closed_hours.close_day,
    "backfill-hours": closed_hours.backfill,
    "stream-bursts": scam_bursts.start,
    "stream-new-texts": new_texts.start,
    "stream-live-feed": live_feed.start,
    "stream-first-deliveries": redeliveries.start,
    "stream-feed-files": feed_ingest.start,
    "replay": replay.replay,
    "query": run_query,
}

_OPTION_HELP = {
    "labelled": "hand-labelled messages, as Parquet or CSV",
    "feed_files": "table of downloaded files, or a folder of <source_name>/*.csv",
    "feed_sources": "table that configures the outside sources",
    "corpus": "labelled messages, as Parquet or CSV",
    "inbox": "messages to judge",
    "model": "location of the model",
    "new_model": "where to save the retrained model",
    "registry": "table of brand codes (default: the built-in codes)",
    "changes": "registry changes: one load, or the folder where they land",
    "reviews": "a load of human reviews",
    "host_checks": "table of reputation checks of link hosts",
    "output": "where to write the results",
    "reports": "where to write the reports (default: <model>_reports)",
    "text": "the message",
    "sender": "its sender",
    "strict": "judge a message without a sender on its content",
    "c": "inverse strength of the regularisation",
    "false_alarm_rate": "share of legitimate messages that may be blocked",
    "miss_rate": "share of scams that may be passed",
    "min_days": "on how many days a brand must have sent messages",
    "min_recipients": "how many people a brand must have written to",
    "max_scam_share": "share of a brand's messages that may count as scams, false alarms included",
    "seed": "seed of the 80/20 split",
    "cross_validation": "also report five-fold cross-validation",
    "holdout": "measure only on the rows that the training job kept from the model",
    "stage": f"run only this stage: {', '.join(chain.STAGES)}",
    "day": "load only this UTC day, YYYY-MM-DD",
    "before": "the first UTC day that is not complete yet (default: today)",
    "doubtful_only": "explain only the messages that the model is unsure about",
    "size": "how many messages to pick",
    "interval": "keep running, with a micro-batch every such interval, for example '5 minutes'",
    "forget_after": "forget a message's id this long after seeing it, for example '7 days' (default: never)",
    "job": f"the streaming job to feed: {' or '.join(replay.ORDERED_JOBS)}",
    "archive": "stored messages, in any order",
    "window_minutes": "how far the stream moves past a message's arrival before its id is forgotten",
    "name": "name of the query",
    "data_dir": "folder with one <table>.parquet per input table",
}

_MAX_DISPLAY_ROWS = 20


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    (option_type,) = set(get_args(parameter.annotation) or [parameter.annotation]) - {
        NoneType
    }
    kwargs_by_type = {
        bool: {"action": argparse.BooleanOptionalAction},
        date: {"type": date.fromisoformat},
    }
    subparser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        required=parameter.default is parameter.empty,
        default=parameter.default,
        help=_OPTION_HELP[parameter.name],
        **kwargs_by_type.get(option_type, {"type": option_type}),
    )


def _get_description(function: Callable) -> str:
    return inspect.getdoc(function).replace("``", "'")


def _get_summary(function: Callable) -> str:
    return _get_description(function).partition("\n")[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="luresift", description="Find payment scams in text messages."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_summary(job), description=_get_description(job)
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[1:]:
            _add_option(subparser, parameter)
    query_summaries = (
        f"{name}\n    {_get_summary(query)}"
        for name, query in discover_queries().items()
    )
    subparsers.choices["query"].epilog = "\n".join(query_summaries)
    return parser


def _handle_result(result: object) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        preview = result.limit(_MAX_DISPLAY_ROWS + 1).toArrow()
        is_single_row = preview.num_rows == 1
        result.sparkSession.createDataFrame(preview).show(
            _MAX_DISPLAY_ROWS, truncate=not is_single_row, vertical=is_single_row
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    job = _COMMANDS[options.pop("command")]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        _handle_result(job(build_session(), **options))
    except JobError as error:
        _log.error("%s", error)
        return 1
    return 0
