"""The text cleaner and the scam model as Spark ML stages, for pipelines, cross-validators and model stores."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCol,
    HasLabelCol,
    HasOutputCol,
    HasPredictionCol,
    HasProbabilityCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from luresift.errors import MissingInputError
from luresift.functions.text import clean
from luresift.model import scoring
from luresift.model.training import DEFAULT_C, TrainingSet, build_training_sets
from luresift.model.vocabulary import (
    TERM_LIMITS,
    prepare_documents,
    truncate_vocabulary,
)
from luresift.operators.terms import CHAR, WORD
from luresift.runtime import run_concurrently
from luresift.sources import versions


class TextCleaner(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Normalises the raw text in ``inputCol`` for the model and adds it as ``outputCol``."""

    def __init__(self, **params) -> None:
        super().__init__()
        self._setDefault(inputCol="text", outputCol="processed")._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), clean(col(self.getInputCol())))


class _ScamParams(HasInputCol, HasLabelCol, HasProbabilityCol, HasPredictionCol):
    c = Param(
        Params._dummy(),
        "c",
        "inverse strength of the regularisation",
        TypeConverters.toFloat,
    )
    maxWordTerms = Param(
        Params._dummy(),
        "maxWordTerms",
        "words and word pairs to keep",
        TypeConverters.toInt,
    )
    maxCharTerms = Param(
        Params._dummy(), "maxCharTerms", "character runs to keep", TypeConverters.toInt
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(inputCol="processed", probabilityCol="scam_prob")
        self._setDefault(
            c=DEFAULT_C, maxWordTerms=TERM_LIMITS[WORD], maxCharTerms=TERM_LIMITS[CHAR]
        )


class ScamClassifier(
    Estimator, _ScamParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits the vocabulary, class weights and logistic regression on the cleaned text of rows labelled 0 or 1.

    All three come from the rows passed to ``fit``, so no data leaks across the folds of a ``CrossValidator``.
    """

    def __init__(self, **params) -> None:
        super().__init__()
        self._set(**params)

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, ScamModel]]:
        """Return ``(index, model)`` for each param map. If all use the same columns, terms are counted only once."""
        estimators = [self.copy(params) for params in paramMaps]
        if (
            len(
                {
                    (estimator.getInputCol(), estimator.getLabelCol())
                    for estimator in estimators
                }
            )
            != 1
        ):
            return super().fitMultiple(dataset, paramMaps)
        max_limits = {
            block: max(estimator._limits()[block] for estimator in estimators)
            for block in (WORD, CHAR)
        }
        training_set = estimators[0]._training_set(dataset, max_limits)
        fit_fns = [
            partial(estimator._fit_within, training_set) for estimator in estimators
        ]
        return enumerate(
            run_concurrently(dataset.sparkSession, fit_fns, training_set.fits_at_once)
        )

    def _fit(self, dataset: DataFrame) -> ScamModel:
        return self._fit_within(self._training_set(dataset, self._limits()))

    def _limits(self) -> dict[str, int]:
        return {
            WORD: self.getOrDefault(self.maxWordTerms),
            CHAR: self.getOrDefault(self.maxCharTerms),
        }

    def _training_set(self, dataset: DataFrame, limits: dict[str, int]) -> TrainingSet:
        labelled = dataset.select(
            self.getInputCol(), self.getLabelCol(), monotonically_increasing_id()
        )
        return build_training_sets(
            prepare_documents(labelled.toDF("processed", "label", "msg_id")),
            [lit(True)],
            limits,
        )[0]

    def _fit_within(self, training_set: TrainingSet) -> ScamModel:
        truncated_set = replace(
            training_set,
            vocabulary=truncate_vocabulary(training_set.vocabulary, self._limits()),
        )
        return self._copyValues(ScamModel(truncated_set.fit(self.getOrDefault(self.c))))


class ScamModel(Model, _ScamParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds scam probability and prediction columns, both doubles, using a fitted or deployed ``model``."""

    def __init__(self, model: scoring.Model | None = None, **params) -> None:
        super().__init__()
        self.model = model
        self._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Nest the input columns in a struct to avoid name collisions with the scoring columns.
        nested = dataset.select(
            struct("*").alias("given"), col(self.getInputCol()).alias("processed")
        )
        probability = col("scam_prob").alias(self.getProbabilityCol())
        prediction = col("pred").cast("double").alias(self.getPredictionCol())
        return self.model.score(nested).select("given.*", probability, prediction)

    def write(self) -> DefaultParamsWriter:
        return _ScamModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ScamModelReader(cls)


class _ScamModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.model.table().write.parquet(f"{path}/data")


class _ScamModelReader(DefaultParamsReader):
    def load(self, path: str) -> ScamModel:
        stage = super().load(path)
        stage.model = scoring.load_model(self.sparkSession, f"{path}/data")
        return stage


def publish_pipeline(
    spark: SparkSession, pipeline: PipelineModel, location: str
) -> None:
    """Atomically publish ``pipeline`` and all its stages as the current model version at ``location``."""
    version_dir = versions.get_next_version_dir(spark, location)
    pipeline.save(version_dir)
    versions.mark_complete(spark, version_dir)


def load_pipeline(spark: SparkSession, location: str) -> PipelineModel:
    """Load the latest pipeline published or saved at ``location``."""
    version_dir = versions.current(spark, location)
    if version_dir is None:
        raise MissingInputError(
            f"There is no model at {location}. Run luresift calibrate or select-model first."
        )
    return PipelineModel.load(version_dir)
