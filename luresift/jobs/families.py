"""Template family jobs: cluster near-duplicate messages to detect leakage, audit labels and classify the inbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from luresift.jobs.reporting import log_table
from luresift.model import label_audit
from luresift.model.scoring import load_model
from luresift.model.validation import compare_splits
from luresift.operators import templates
from luresift.operators.evaluation import measure
from luresift.operators.families import leakage, with_family_leakage
from luresift.operators.messages import transform_distinct_messages
from luresift.operators.splits import SEED, with_holdout_split
from luresift.runtime import materialize, repartition_if_small
from luresift.sources.corpus_csv import read_corpus
from luresift.sources.tables import INBOX, REVIEWS
from luresift.sources.versions import current, publish


def group(spark: SparkSession, corpus: str, output: str, seed: int = SEED) -> DataFrame:
    """Cluster labelled messages into near-duplicate families and detect train/test leakage.

    Writes under ``output``: ``families`` (returned) and ``leakage``, the count and fraction of the
    training job's test rows that share a family with a training row.
    """
    split_df = with_holdout_split(read_corpus(spark, corpus), seed=seed)
    families = publish(
        with_family_leakage(repartition_if_small(split_df, "msg_id")),
        f"{output}/families",
    )
    log_table(
        "Test rows with a relative in training",
        publish(leakage(families), f"{output}/leakage"),
    )
    return families


def measure_leakage(
    spark: SparkSession, corpus: str, output: str, seed: int = SEED
) -> DataFrame:
    """Measure how much template leakage inflates test metrics by also evaluating a model on held-out families.

    Runs ``group``, then writes and returns ``split_comparison``.
    """
    families = group(spark, corpus, output, seed).join(
        read_corpus(spark, corpus).select("msg_id", "text"), "msg_id"
    )
    comparison = publish(compare_splits(families), f"{output}/split_comparison")
    log_table("Test measures by kind of split", comparison)
    return comparison


def audit_labels(spark: SparkSession, corpus: str, output: str) -> DataFrame:
    """Find and correct labels that disagree with both their template family and an out-of-fold prediction.

    Writes under ``output``: ``audit`` (returned), with an action and its evidence for every row labelled 0 or 1;
    ``corrected_corpus``, all rows, ready for training; and ``noise``, a summary by language and label.
    Like cross-validation, this requires at least five rows per class.
    """
    labelled = read_corpus(spark, corpus)
    evidence = label_audit.build_label_evidence(
        labelled.select("msg_id", "text", "label", "language")
    )
    audit = publish(label_audit.judge_labels(evidence), f"{output}/audit")
    publish(
        label_audit.apply_label_corrections(labelled, audit),
        f"{output}/corrected_corpus",
    )
    log_table(
        "Wrong and doubtful labels",
        publish(label_audit.summarize_noise_by_language(audit), f"{output}/noise"),
    )
    return audit


def find_templates(
    spark: SparkSession, inbox: str, corpus: str, model: str, output: str
) -> DataFrame:
    """Group inbox messages by template and find templates with no near-duplicate in the labelled corpus.

    Writes under ``output``: ``templates`` (returned), each with its pattern, reach and labelled near-duplicates;
    ``assignments``, the template of each readable message; and ``novelty``, the daily fraction of messages
    from unseen templates.
    """
    scored = transform_distinct_messages(
        INBOX.read(spark, inbox), load_model(spark, model).score
    )
    clustered = templates.union_with_families(
        scored, repartition_if_small(read_corpus(spark, corpus), "msg_id")
    )
    template_stats = materialize(templates.describe_templates(clustered))
    assignments = publish(
        templates.assignments(clustered, template_stats), f"{output}/assignments"
    )
    novelty = publish(
        templates.summarize_daily_novelty(assignments), f"{output}/novelty"
    )
    log_table(
        "Messages of templates that the corpus lacks",
        novelty.orderBy(desc("arrival_day")),
    )
    return publish(template_stats.drop("family"), f"{output}/templates")


def judge_by_template(
    spark: SparkSession, inbox: str, corpus: str, reviews: str, model: str, output: str
) -> DataFrame:
    """Propagate review labels to all messages of a template, catching new scams without retraining.

    Runs ``find_templates``, then writes ``verdicts`` (returned) and ``gain``: metrics on reviewed messages
    for the model alone and for the model combined with the other messages' reviews.
    """
    find_templates(spark, inbox, corpus, model, output)
    assignments = spark.read.parquet(current(spark, f"{output}/assignments"))
    verdicts = publish(
        templates.propagate_review_labels(assignments, REVIEWS.read(spark, reviews)),
        f"{output}/verdicts",
    )
    predictor_names = {"pred": "model", "template_pred": "with_reviews"}
    reviewed = verdicts.dropna(subset="label").withColumnsRenamed(predictor_names)
    metrics = measure(
        reviewed.unpivot("label", list(predictor_names.values()), "judge", "pred"),
        "judge",
    )
    log_table("Measures on reviewed messages", publish(metrics, f"{output}/gain"))
    return verdicts
