"""Apply a saved model to any DataFrame that has a ``text`` column."""

from __future__ import annotations

from abc import ABC, abstractmethod

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    log,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from luresift.errors import JobError
from luresift.functions.common import with_pushdown_barrier, digest
from luresift.functions.verdict import prediction, probability
from luresift.model import features
from luresift.operators.joins import lookup_join
from luresift.operators.messages import with_processed
from luresift.operators.terms import BLOCKS, CHAR, WORD, count_terms
from luresift.sources.tables import MODEL_TERMS
from luresift.sources.versions import publish

INTERCEPT = "intercept"


class Model(ABC):
    """A logistic regression model over TF-IDF features. All transformations preserve the input columns and rows."""

    intercept: float

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the model as a DataFrame with the ``MODEL_TERMS`` schema."""

    @abstractmethod
    def with_vector(self, messages: DataFrame) -> DataFrame:
        """Add ``vector``: the ascending ``feature_ids`` of the in-vocabulary terms and their ``weights``."""

    @abstractmethod
    def with_known_counts(self, messages: DataFrame) -> DataFrame:
        """Add ``known``: the counts of in-vocabulary ``word`` and ``char`` term occurrences."""

    @abstractmethod
    def with_contributions(self, messages: DataFrame, top_n: int) -> DataFrame:
        """Add ``contributions``: the ``top_n`` terms by absolute score contribution, in descending order."""

    @abstractmethod
    def _with_dot_product(self, messages: DataFrame) -> DataFrame:
        """Add ``_dot``, the sum of all contributions."""

    def score(self, messages: DataFrame) -> DataFrame:
        """Add ``processed``, ``scam_prob`` and ``pred``."""
        return (
            self._with_dot_product(messages)
            .withColumn("scam_prob", probability(self.intercept + col("_dot")))
            .withColumn("pred", prediction(col("scam_prob")))
            .drop("_dot")
        )

    def save(self, location: str) -> DataFrame:
        """Replace the model at ``location`` and return the stored table."""
        return publish(self.table(), location)


class BroadcastModel(Model):
    """A model small enough to broadcast, so that scoring needs no shuffle."""

    def __init__(self, spark: SparkSession, table: pa.Table) -> None:
        self.intercept = _get_single_intercept(
            table.filter(pc.field("block") == INTERCEPT)["coef"].to_pylist()
        )
        self._spark, self._table = spark, table
        self.features = features.FeatureExpressions(
            spark, table.filter(pc.field("block").isin(BLOCKS)).sort_by("feature_id")
        )

    def table(self) -> DataFrame:
        return self._spark.createDataFrame(self._table, MODEL_TERMS.schema)

    def with_vector(self, messages: DataFrame) -> DataFrame:
        return self._attach(messages, "vector", self.features.sparse_lists())

    def with_known_counts(self, messages: DataFrame) -> DataFrame:
        return self._attach(messages, "known", self.features.known_counts())

    def with_contributions(self, messages: DataFrame, top_n: int) -> DataFrame:
        return self._attach(
            messages, "contributions", self.features.strongest_contributions(top_n)
        )

    def _with_dot_product(self, messages: DataFrame) -> DataFrame:
        return self._attach(messages, "_dot", self.features.dot_product())

    @staticmethod
    def _attach(messages: DataFrame, col_name: str, expr: Column) -> DataFrame:
        return with_processed(messages).withColumn(
            col_name, with_pushdown_barrier(expr)
        )


class JoinedModel(Model):
    """A model of any size, applied by joining the terms of each distinct text to the model table."""

    def __init__(self, table: DataFrame) -> None:
        self.intercept = _get_single_intercept(
            [row.coef for row in table.filter(col("block") == INTERCEPT).take(2)]
        )
        self._table = table

    def table(self) -> DataFrame:
        return self._table

    def with_vector(self, messages: DataFrame) -> DataFrame:
        entries = sort_array(collect_list(self._if_known("feature_id", "weight")))
        vector = struct(
            entries["feature_id"].alias("feature_ids"),
            entries["weight"].alias("weights"),
        )
        return self._attach(messages, vector.alias("vector"))

    def with_known_counts(self, messages: DataFrame) -> DataFrame:
        counts = (
            F.sum(when(col("block") == block, col("tf")).otherwise(0)).alias(block)
            for block in BLOCKS
        )
        return self._attach(messages, struct(*counts).alias("known"))

    def with_contributions(self, messages: DataFrame, top_n: int) -> DataFrame:
        sort_key = (-F.round(F.abs("contribution"), features.RANKING_DECIMALS)).alias(
            "weakness"
        )
        ranked = sort_array(
            collect_list(
                self._if_known(sort_key, "feature_id", "block", "term", "contribution")
            )
        )
        top_terms = transform(
            F.slice(ranked, 1, top_n),
            lambda entry: entry.dropFields("weakness", "feature_id"),
        )
        return self._attach(messages, top_terms.alias("contributions"))

    def _with_dot_product(self, messages: DataFrame) -> DataFrame:
        return self._attach(
            messages, coalesce(F.sum("contribution"), lit(0.0)).alias("_dot")
        )

    @staticmethod
    def _if_known(*fields: Column | str) -> Column:
        return when(col("feature_id").isNotNull(), struct(*fields))

    def _attach(self, messages: DataFrame, agg_expr: Column) -> DataFrame:
        """Add an aggregate over each text's in-vocabulary terms. A placeholder row per text preserves those with none."""
        keyed = with_processed(messages).withColumn("_text", digest(col("processed")))
        texts = keyed.select("_text", "processed").distinct()
        words, chars = (
            count_terms(texts, "_text", block).withColumn("block", lit(block))
            for block in (WORD, CHAR)
        )
        tfidf = (1 + log("tf")) * col("idf")
        text_aggregates = (
            lookup_join(
                words.union(chars), self._table, ["block", "term"], row_id=["_text"]
            )
            .unionByName(texts.select("_text"), allowMissingColumns=True)
            .withColumn(
                "weight",
                tfidf
                / sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("_text", "block"))),
            )
            .withColumn("contribution", col("weight") * col("coef"))
            .groupBy("_text")
            .agg(agg_expr)
        )
        return lookup_join(keyed, text_aggregates, ["_text"], "left").drop("_text")


def _get_single_intercept(values: list[float]) -> float:
    if len(values) != 1:
        raise JobError(
            f"A model table must have exactly one intercept row. {MODEL_TERMS.remedy}"
        )
    return values[0]


def model_from_table(table: DataFrame) -> Model:
    """Build a ``BroadcastModel`` from ``table`` if it is small enough, otherwise a ``JoinedModel``."""
    head = table.limit(features.BROADCAST_TERMS + 1).toArrow()
    if head.num_rows > features.BROADCAST_TERMS:
        return JoinedModel(table)
    return BroadcastModel(table.sparkSession, head)


def load_model(spark: SparkSession, location: str) -> Model:
    """Load the model saved at ``location``. If it is missing, raise an error that names the training job."""
    return model_from_table(MODEL_TERMS.read(spark, location))
