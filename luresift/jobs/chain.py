"""Four-stage pipeline from raw files to verdicts. Each stage reads the previous stage's output."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from luresift.errors import JobError, MissingInputError
from luresift.jobs import corpus, inbox
from luresift.jobs.reporting import log_table
from luresift.model.training import fit_model
from luresift.model.vocabulary import prepare_documents
from luresift.operators.evaluation import measure
from luresift.operators.splits import TEST, TRAIN, with_holdout_split
from luresift.sources import versions

_log = logging.getLogger(__name__)

# Stages in execution order, each named after the table it writes under the output path.
STAGES = ("corpus", "split", "model", "verdicts")


@dataclass(frozen=True)
class PipelinePaths:
    """Input and output paths of the pipeline, with methods to run its stages."""

    spark: SparkSession
    labelled: str
    feed_files: str
    feed_sources: str
    inbox: str
    output: str
    registry: str | None = None

    def unfinished(self) -> tuple[str, ...]:
        """Return the pending stages, starting at the first whose table is missing, incomplete or older than its input."""
        upstream_published_at = 0
        for index, stage in enumerate(STAGES):
            published_at = versions.get_last_publish_time(
                self.spark, self._location(stage)
            )
            if published_at is None or published_at < upstream_published_at:
                return STAGES[index:]
            upstream_published_at = published_at
        return ()

    def run_stage(self, stage: str) -> None:
        """Run one stage, replacing its output table."""
        runners = dict(
            zip(
                STAGES,
                (self._build_corpus, self._split, self._train, self._judge),
                strict=True,
            )
        )
        if stage not in runners:
            raise JobError(
                f"There is no stage {stage}; the stages are {', '.join(STAGES)}."
            )
        _log.info("Running stage %s.", stage)
        runners[stage]()

    def result(self, stage: str) -> DataFrame:
        """Read a stage's output table, or raise ``MissingInputError`` naming the stage if it never completed."""
        version_path = versions.current(self.spark, self._location(stage))
        if version_path is None:
            raise MissingInputError(
                f"There is no finished table at {self._location(stage)}. Run stage {stage} first."
            )
        return self.spark.read.parquet(version_path)

    def _location(self, stage: str) -> str:
        return f"{self.output}/{stage}"

    def _build_corpus(self) -> None:
        corpus.build(
            self.spark, self.labelled, self.feed_files, self.feed_sources, self.output
        )

    def _split(self) -> None:
        labelled = self.result("corpus").select("msg_id", "text", "label")
        versions.publish(with_holdout_split(labelled), self._location("split"))

    def _train(self) -> None:
        split_df = self.result("split")
        model = fit_model(prepare_documents(split_df.filter(col("split") == TRAIN)))
        log_table(
            "Measures on the test rows",
            measure(model.score(split_df.filter(col("split") == TEST))),
        )
        model.save(self._location("model"))

    def _judge(self) -> None:
        self.result("model")
        inbox.analyze(
            self.spark, self.inbox, self._location("model"), self.output, self.registry
        )


def run(
    spark: SparkSession,
    labelled: str,
    feed_files: str,
    feed_sources: str,
    inbox: str,
    output: str,
    registry: str | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Run the pending stages (corpus, split, model, verdicts), or only the given stage.

    Returns the verdicts, or the given stage's table. To reprocess with new input, run the ``corpus``
    stage, which invalidates all downstream stages.
    """
    pipeline = PipelinePaths(
        spark, labelled, feed_files, feed_sources, inbox, output, registry
    )
    for stage_name in (stage,) if stage else pipeline.unfinished():
        pipeline.run_stage(stage_name)
    return pipeline.result(stage or STAGES[-1])
