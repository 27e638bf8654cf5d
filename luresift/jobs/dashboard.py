"""Dashboard job: corpus statistics and evaluation metrics for the saved model."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, count, count_if, lit, when

from luresift.errors import MissingInputError
from luresift.functions.metrics import CONFUSION_CELLS
from luresift.model.inspection import get_top_features
from luresift.model.scoring import model_from_table
from luresift.operators.evaluation import measure
from luresift.operators.profile import build_language_class_crosstab, sample_rows
from luresift.operators.splits import TEST, filter_valid_labels, with_holdout_split
from luresift.runtime import run_concurrently, create_local_df, repartition_if_small
from luresift.sources.corpus_csv import read_corpus
from luresift.sources.tables import MODEL_TERMS
from luresift.sources.versions import publish

_log = logging.getLogger(__name__)

_SUSPICIOUS_ACCURACY_THRESHOLD = 0.999


def build(
    spark: SparkSession, corpus: str, model: str, output: str, holdout: bool = False
) -> DataFrame:
    """Profile the corpus, evaluate the saved model on it and list the model's top features.

    Writes ``figures`` (returned), ``sample`` and ``languages`` under ``output``. The model is evaluated
    on all labelled rows or, with ``holdout``, on the training job's test split.
    If the corpus or model is missing, the sections that do not depend on it are still written.
    """
    labelled = _read_if_exists(read_corpus, spark, corpus)
    terms = _read_if_exists(MODEL_TERMS.read, spark, model)
    sections = [
        create_local_df(spark, [], "section STRING, item STRING, figure DOUBLE")
    ]
    profile_tables = {}
    if labelled is not None:
        sections.append(_build_corpus_sections(labelled))
        profile_tables = {
            "sample": sample_rows(labelled),
            "languages": build_language_class_crosstab(labelled),
        }
    if terms is not None:
        sections.append(_build_term_sections(terms))
    if labelled is not None and terms is not None:
        eval_df = (
            with_holdout_split(labelled).filter(col("split") == TEST)
            if holdout
            else filter_valid_labels(labelled)
        )
        sections.append(_build_metrics_section(eval_df, terms))

    tables = {"figures": reduce(DataFrame.union, sections), **profile_tables}
    stats, *_ = run_concurrently(
        spark, [partial(publish, df, f"{output}/{name}") for name, df in tables.items()]
    )

    accuracy_row = stats.filter(
        (col("section") == "metrics") & (col("item") == "accuracy")
    ).first()
    if accuracy_row and accuracy_row.figure >= _SUSPICIOUS_ACCURACY_THRESHOLD:
        _log.warning(
            "An accuracy of %.4f is over-optimistic: these rows probably resemble the training rows more "
            "than real traffic does.",
            accuracy_row.figure,
        )
    return stats


def _read_if_exists(
    reader: Callable[[SparkSession, str], DataFrame], spark: SparkSession, path: str
) -> DataFrame | None:
    try:
        return reader(spark, path)
    except MissingInputError as exc:
        _log.warning("Some sections are left out. %s", exc)
        return None


def _build_section(
    df: DataFrame, section: Column | str, item: Column | str, value: Column
) -> DataFrame:
    return df.select(lit(section), item, value.cast("double"))


def _unpivot_to_section(wide_df: DataFrame, section: str) -> DataFrame:
    return _build_section(
        wide_df.unpivot([], None, "item", "figure"), section, "item", col("figure")
    )


def _build_corpus_sections(labelled: DataFrame) -> DataFrame:
    valid_df = filter_valid_labels(labelled)
    label = col("label")
    class_counts = valid_df.agg(
        count("*"), count_if(label == 1), count_if(label == 0)
    ).toDF("total", "scam", "legitimate")
    language_counts = valid_df.dropna(subset="language").groupBy("language").count()
    return _unpivot_to_section(class_counts, "corpus").union(
        _build_section(language_counts, "language", "language", col("count"))
    )


def _build_term_sections(terms: DataFrame) -> DataFrame:
    section = concat(lit("top_"), "side")
    item = concat_ws(":", "block", "term")
    value = when(col("side") == "scam", col("coef")).otherwise(col("strength"))
    return _build_section(get_top_features(terms), section, item, value)


def _build_metrics_section(eval_df: DataFrame, terms: DataFrame) -> DataFrame:
    metrics = measure(
        model_from_table(terms).score(repartition_if_small(eval_df, "msg_id"))
    )
    renamed = metrics.withColumnsRenamed(
        {"scam_precision": "precision", "scam_recall": "recall"}
    )
    return _unpivot_to_section(
        renamed.select(*CONFUSION_CELLS, "accuracy", "precision", "recall"), "metrics"
    )
