"""Model selection job: tune the vocabulary size with Spark ML's ``CrossValidator``."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from luresift.jobs.reporting import log_table
from luresift.model.stages import ScamClassifier, TextCleaner, publish_pipeline
from luresift.model.validation import folded_documents
from luresift.model.vocabulary import TERM_LIMITS
from luresift.operators.splits import FOLDS
from luresift.operators.terms import CHAR, WORD
from luresift.runtime import create_local_df
from luresift.sources.corpus_csv import read_corpus
from luresift.sources.versions import publish

TRIALS_SCHEMA = "max_word_terms INT, max_char_terms INT, mean_f1 DOUBLE, std_f1 DOUBLE, is_best BOOLEAN"

# Divisors applied to the default vocabulary size. The smallest vocabulary comes first so that it wins ties.
_SHRINKAGES = (10, 1)


def select_model(
    spark: SparkSession, corpus: str, model: str, output: str
) -> DataFrame:
    """Cross-validate a reduced and a full vocabulary, then save the best model, refitted on all rows.

    Saves a Spark ML pipeline that scores raw text to ``model``. Writes ``trials`` under ``output`` and
    returns it. Uses the same folds as the training job.
    """
    documents_df = folded_documents(
        read_corpus(spark, corpus).select("msg_id", "text", "label")
    )
    classifier = ScamClassifier()
    vocab_sizes = [
        (TERM_LIMITS[WORD] // divisor, TERM_LIMITS[CHAR] // divisor)
        for divisor in _SHRINKAGES
    ]
    cv_model = CrossValidator(
        estimator=classifier,
        estimatorParamMaps=[
            {classifier.maxWordTerms: word_limit, classifier.maxCharTerms: char_limit}
            for word_limit, char_limit in vocab_sizes
        ],
        evaluator=MulticlassClassificationEvaluator(
            metricName="fMeasureByLabel", metricLabel=1.0
        ),
        numFolds=FOLDS,
        foldCol="fold",
        parallelism=len(vocab_sizes),
    ).fit(documents_df.withColumn("fold", col("fold") - 1))
    publish_pipeline(spark, PipelineModel([TextCleaner(), cv_model.bestModel]), model)

    best_word_limit = cv_model.bestModel.getOrDefault("maxWordTerms")
    cv_results = zip(vocab_sizes, cv_model.avgMetrics, cv_model.stdMetrics, strict=True)
    rows = [
        (*size, mean_f1, std_f1, size[0] == best_word_limit)
        for size, mean_f1, std_f1 in cv_results
    ]
    trials_df = publish(create_local_df(spark, rows, TRIALS_SCHEMA), f"{output}/trials")
    log_table("Cross-validated F1 by size of vocabulary", trials_df)
    return trials_df
