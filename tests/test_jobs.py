"""Tests for batch jobs: side outputs, reports, reruns and missing inputs."""

from __future__ import annotations

import logging
import random
import re

import pytest

from luresift.cli import main
from luresift.errors import JobError, MissingInputError
from luresift.jobs import (
    chain,
    corpus,
    dashboard,
    inbox,
    promotion,
    registry,
    reviews,
    sightings,
    training,
)
from luresift.operators import joins
from luresift.plans import corpus_sql, incremental_sql, senders_sql, verdicts_sql
from luresift.plans.catalogue import run_query
from luresift.sources import tables, versions
from luresift.sources.corpus_csv import read_csv
from tests import brute_force, odd_rows
from tests.support import (
    assert_same_rows,
    simulate_incomplete_write,
    moment,
    run_sql,
    write_rows,
)


@pytest.fixture(autouse=True)
def informative_log(caplog):
    caplog.set_level(logging.INFO, "luresift")


def get_table_paths(data_dir: str, *input_tables: tables.Table) -> list[str]:
    return [table.under(data_dir) for table in input_tables]


def stored(spark, location):
    return spark.read.parquet(versions.current(spark, str(location)))


def assert_matches_sql(df, statement: str, data_dir: str) -> None:
    expected = run_sql(statement, data_dir)
    assert_same_rows(df.select(expected.column_names), expected)


def write_overlapping_loads(
    table: tables.Table, rows: list[tuple], output_dir
) -> list[str]:
    shuffled = random.Random(0).sample(rows, len(rows))
    third = len(rows) // 3
    loads = [shuffled[: 2 * third], shuffled[third:], shuffled[:third]]
    return [
        write_rows(table, load, output_dir / f"load-{i}.parquet")
        for i, load in enumerate(loads)
    ]


def test_corpus_job_reports_failures_and_replaces_output(
    spark, odd_dir, sample_dir, tmp_path, caplog
):
    for data_dir in (sample_dir, odd_dir):
        input_paths = get_table_paths(
            data_dir, tables.LABELLED, tables.FEED_FILES, tables.FEED_SOURCES
        )
        corpus.build(spark, *input_paths, str(tmp_path))

    corpus_df = stored(spark, tmp_path / "corpus")
    assert_matches_sql(corpus_df, corpus_sql.BUILD_CORPUS, odd_dir)
    by_precedence = corpus_df.orderBy("source_rank", "origin_id", "record_no").collect()
    assert [row.msg_id for row in by_precedence] == list(range(len(by_precedence)))
    export_sql = (
        f"SELECT nullif(text, '') AS text, label FROM ({corpus_sql.BUILD_CORPUS})"
    )
    assert_matches_sql(read_csv(spark, str(tmp_path / "csv")), export_sql, odd_dir)
    assert_matches_sql(
        stored(spark, tmp_path / "summary"), corpus_sql.CORPUS_BUILD_SUMMARY, odd_dir
    )
    assert_matches_sql(
        stored(spark, tmp_path / "file_audit"), corpus_sql.FEED_FILE_AUDIT, odd_dir
    )
    assert all(
        word in caplog.text
        for word in ("unreadable", "missing_column", "silent", "language_class")
    )


def test_training_logs_metrics_and_dashboard_matches_them(
    spark, odd_dir, tmp_path, caplog
):
    labelled_path = tables.LABELLED.under(odd_dir)
    model_path = str(tmp_path / "model")
    test_metrics = training.train(
        spark, labelled_path, model_path
    ).test_measures.first()
    assert all(
        word in caplog.text
        for word in ("legitimate.", "accuracy", "weighted avg", "std_f1")
    )
    assert stored(spark, tmp_path / "model_reports" / "cross_validation").count() == 5

    metrics_df = dashboard.build(
        spark, labelled_path, model_path, str(tmp_path), holdout=True
    ).filter("section = 'metrics'")
    dashboard_metrics = dict(metrics_df.select("item", "figure").collect())
    assert all(
        dashboard_metrics[metric] == test_metrics[metric]
        for metric in ("tn", "fp", "fn", "tp", "accuracy")
    )


def test_training_on_tiny_dataset_skips_only_cross_validation(spark, tmp_path, caplog):
    labelled_path = write_rows(
        tables.LABELLED,
        [(1, "see you", 0, None), (2, "send otp", 1, None)],
        tmp_path / "few.parquet",
    )
    result = training.train(spark, labelled_path, str(tmp_path / "model"))
    assert sorted(result.predictions.select("label", "split", "pred").collect()) == [
        (0, "train", 0),
        (1, "train", 1),
    ]
    assert "Cross-validation skipped" in caplog.text


def test_missing_input_error_names_upstream_job(spark, odd_dir, tmp_path):
    missing_path = str(tmp_path / "absent")
    with pytest.raises(MissingInputError, match="build-corpus"):
        training.train(spark, missing_path, str(tmp_path / "model"))
    with pytest.raises(MissingInputError, match="luresift train"):
        training.recheck(spark, tables.LABELLED.under(odd_dir), missing_path)
    with pytest.raises(MissingInputError, match="luresift train"):
        inbox.analyze(spark, tables.INBOX.under(odd_dir), missing_path, str(tmp_path))


def test_analysis_job_writes_advice_and_rejects(spark, odd_dir, tmp_path):
    inbox_path, model_path, registry_path = get_table_paths(
        odd_dir, tables.INBOX, tables.MODEL_TERMS, tables.REGISTRY
    )
    inbox.analyze(spark, inbox_path, model_path, str(tmp_path), registry_path)
    assert {"headline", "reasons", "tips"} <= set(
        stored(spark, tmp_path / "verdicts").columns
    )
    assert_matches_sql(
        stored(spark, tmp_path / "verdicts"), verdicts_sql.ADVICE_CASES, odd_dir
    )
    assert_matches_sql(
        stored(spark, tmp_path / "rejects"), verdicts_sql.REJECTED_MESSAGES, odd_dir
    )


@pytest.mark.parametrize(
    ("missing", "sections", "remedy"),
    [
        (0, {"top_scam", "top_legitimate"}, "build-corpus"),
        (1, {"corpus", "language"}, "luresift train"),
    ],
)
def test_dashboard_skips_sections_with_missing_inputs(
    spark, odd_dir, tmp_path, caplog, missing, sections, remedy
):
    input_paths = get_table_paths(odd_dir, tables.LABELLED, tables.MODEL_TERMS)
    input_paths[missing] = str(tmp_path / "absent")
    assert {
        row.section
        for row in dashboard.build(spark, *input_paths, str(tmp_path)).collect()
    } == sections
    assert remedy in caplog.text


def test_dashboard_warns_on_perfect_score(spark, odd_dir, tmp_path, caplog):
    model_path = tables.MODEL_TERMS.under(odd_dir)
    dashboard.build(spark, tables.LABELLED.under(odd_dir), model_path, str(tmp_path))
    assert "over-optimistic" not in caplog.text
    assert stored(spark, tmp_path / "sample").count() == 12
    assert_matches_sql(
        stored(spark, tmp_path / "languages"),
        corpus_sql.LANGUAGE_CLASS_CROSSTAB,
        odd_dir,
    )

    seen_path = write_rows(
        tables.LABELLED,
        [(1, odd_rows.SCAM_TEXTS[0], 1, None)],
        tmp_path / "seen.parquet",
    )
    dashboard.build(spark, seen_path, model_path, str(tmp_path))
    assert "over-optimistic" in caplog.text


def test_pipeline_resumes_at_first_incomplete_stage(spark, odd_dir, tmp_path):
    input_paths = get_table_paths(
        odd_dir, tables.LABELLED, tables.FEED_FILES, tables.FEED_SOURCES, tables.INBOX
    )
    args = (spark, *input_paths, str(tmp_path), tables.REGISTRY.under(odd_dir))
    for stage, upstream_stage in {
        "split": "corpus",
        "model": "split",
        "verdicts": "model",
    }.items():
        with pytest.raises(
            MissingInputError, match=f"Run stage {upstream_stage} first"
        ):
            chain.run(*args, stage=stage)

    chain.run(*args, stage="corpus")
    simulate_incomplete_write(spark.range(1), tmp_path / "split" / "v00000001")
    assert chain.PipelinePaths(*args).unfinished() == ("split", "model", "verdicts")
    verdicts = chain.run(*args).collect()
    assert len(versions.list_complete_versions(spark, f"{tmp_path}/corpus")) == 1
    assert chain.PipelinePaths(*args).unfinished() == ()

    train_df = stored(spark, tmp_path / "split").filter("split = 'train'")
    reference_model = brute_force.fit(train_df.select("text", "label").collect())
    texts = {
        row[0]: row[3] for row in odd_rows.INBOX if row[3] not in odd_rows.BLANK_TEXTS
    }
    expected = {
        sms_id: reference_model.probability(text) for sms_id, text in texts.items()
    }
    assert {row.sms_id: row.scam_prob for row in verdicts} == pytest.approx(
        expected, abs=0.005
    )

    chain.run(*args, stage="split")
    assert chain.PipelinePaths(*args).unfinished() == ("model", "verdicts")


def test_daily_loads_are_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    inbox_path, model_path, registry_path = get_table_paths(
        odd_dir, tables.INBOX, tables.MODEL_TERMS, tables.REGISTRY
    )
    for day in (3, 1, 3):
        table = sightings.load_days(
            spark,
            inbox_path,
            model_path,
            str(tmp_path),
            registry_path,
            day=moment(day).date(),
        )
    assert table.loads() == {"2026-03-07", "2026-03-09"}
    table = sightings.load_days(
        spark,
        inbox_path,
        model_path,
        str(tmp_path),
        registry_path,
        before=moment(2).date(),
    )
    assert table.loads() == {"2026-03-06", "2026-03-07", "2026-03-09"}
    for _ in range(2):
        table = sightings.load_days(
            spark, inbox_path, model_path, str(tmp_path), registry_path
        )
        assert_matches_sql(table.read(), incremental_sql.DAILY_VERDICT_UPSERT, odd_dir)
    assert (
        len(table.loads())
        == len(versions.list_complete_versions(spark, str(tmp_path)))
        == 5
    )


def test_registry_sync_handles_overlapping_loads(spark, odd_dir, tmp_path):
    for load_path in write_overlapping_loads(
        tables.REGISTRY_CHANGES, odd_rows.REGISTRY_CHANGES, tmp_path
    ):
        synced_df = registry.sync(
            spark, load_path, str(tmp_path), tables.REGISTRY.under(odd_dir)
        )
    assert_matches_sql(synced_df, senders_sql.SYNC_SENDER_REGISTRY, odd_dir)
    quarantined = (
        registry.quarantine_table(spark, str(tmp_path))
        .read()
        .select("change_id", "reason")
        .collect()
    )
    reasons = ["bad_code", "bad_code", "unknown_kind", "unknown_kind", "no_time"]
    assert sorted(quarantined) == list(enumerate(reasons, start=10))

    late_path = write_rows(
        tables.REGISTRY_CHANGES,
        [(99, "GONE", "upsert", "x", "x", moment(0))],
        tmp_path / "late.parquet",
    )
    assert_matches_sql(
        registry.sync(spark, late_path, str(tmp_path)),
        senders_sql.SYNC_SENDER_REGISTRY,
        odd_dir,
    )
    verdict_df = inbox.check_message(
        spark,
        "hi",
        tables.MODEL_TERMS.under(odd_dir),
        "VM-NEWCO",
        f"{tmp_path}/registry",
    )
    assert verdict_df.first().sender_verdict == "Legitimate"


def test_review_merge_handles_overlapping_loads(spark, odd_dir, tmp_path):
    labelled_path, inbox_path = get_table_paths(odd_dir, tables.LABELLED, tables.INBOX)
    for load_path in write_overlapping_loads(
        tables.REVIEWS, odd_rows.REVIEWS, tmp_path
    ):
        merged_df = reviews.merge(
            spark, labelled_path, load_path, inbox_path, str(tmp_path)
        )
    assert_matches_sql(merged_df, corpus_sql.MERGE_REVIEWS_INTO_CORPUS, odd_dir)

    nonblank_sms_ids = {
        row[0] for row in odd_rows.INBOX if row[3] not in odd_rows.BLANK_TEXTS
    }
    invalid_review_ids = {
        row[0]
        for row in odd_rows.REVIEWS
        if row[3] not in (0, 1) or row[1] not in nonblank_sms_ids
    }
    quarantined = reviews.quarantine_table(spark, str(tmp_path)).read().collect()
    assert sorted(row.review_id for row in quarantined) == sorted(invalid_review_ids)
    assert {"undecided", "blank_message"} <= {row.reason for row in quarantined}


def test_retraining_writes_results_and_refuses_to_overwrite_deployed_model(
    spark, odd_dir, tmp_path
):
    labelled_path, inbox_path, model_path = get_table_paths(
        odd_dir, tables.LABELLED, tables.INBOX, tables.MODEL_TERMS
    )
    with pytest.raises(JobError, match="location of its own"):
        reviews.retrain(spark, labelled_path, inbox_path, model_path, model_path + "/")

    reviews.retrain(
        spark,
        labelled_path,
        inbox_path,
        model_path,
        str(tmp_path / "model"),
        str(tmp_path / "shifts"),
    )
    rescored_df = inbox.analyze(
        spark, inbox_path, str(tmp_path / "model"), str(tmp_path)
    )
    expected_df = rescored_df.select("sms_id", rescored_df.scam_prob.alias("new_prob"))
    assert_same_rows(
        stored(spark, tmp_path / "shifts").select("sms_id", "new_prob"), expected_df
    )


def test_feed_parsing_records_all_failed_files(spark, odd_dir, caplog):
    run_query(spark, "parse_feed_files", odd_dir)
    assert_matches_sql(
        stored(spark, re.search(r"named in (\S+)", caplog.text)[1]),
        corpus_sql.FEED_FILE_AUDIT,
        odd_dir,
    )


@pytest.mark.parametrize(
    "name", ["merge_reviews_into_corpus", "registry_sync_impact", "sender_check_as_of"]
)
def test_non_broadcast_joins_do_not_checkpoint_full_inbox(
    spark, sample_dir, monkeypatch, name
):
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    run_query(spark, name, sample_dir).collect()
    n_messages = tables.INBOX.load(spark, sample_dir).count()
    assert all(
        df.count() < n_messages / 5 for df in checkpointed_dfs if "sms_id" in df.columns
    )


@pytest.mark.parametrize(
    ("labels", "chosen"),
    [((0, 1), "candidate"), ((1, 0), "deployed"), ((0, 0), "deployed")],
)
def test_promotion_publishes_best_model_on_held_out_reviews(
    spark, tmp_path, labels, chosen
):
    texts = {
        1: "send your otp",
        2: "see you later",
        3: "SEND OTP!",
        4: " ",
        5: "never reviewed",
    }
    review_labels = [(1, 0), (1, 1), (1, None), (2, 0), (3, 0), (4, 1), (99, 1)]
    rows_by_table = {
        tables.LABELLED: [
            (i, text, labels[i], None) for i, text in enumerate(["see you", "send otp"])
        ],
        tables.INBOX: [
            (sms_id, 1, None, text, None, moment()) for sms_id, text in texts.items()
        ]
        * 2,
        tables.REVIEWS: [
            (i, sms_id, 1, label, moment(i))
            for i, (sms_id, label) in enumerate(review_labels)
        ],
        tables.MODEL_TERMS: [(0, "intercept", "", 1.0, -1.0)],
    }
    input_paths = [
        write_rows(table, rows, table.under(str(tmp_path)))
        for table, rows in rows_by_table.items()
    ]
    results_by_model = {
        row.model_name: row
        for row in promotion.promote(spark, *input_paths, str(tmp_path)).collect()
    }

    assert ("candidate" in results_by_model) == (len(set(labels)) == 2)
    assert [name for name, row in results_by_model.items() if row.is_chosen] == [chosen]
    assert {(row.n_test, row.n_scam) for row in results_by_model.values()} == {(2, 1)}
    source_path = input_paths[-1] if chosen == "deployed" else tmp_path / "candidate"
    assert_same_rows(stored(spark, tmp_path / "chosen"), stored(spark, source_path))


def test_cli_trains_on_csv_and_checks_message(spark, tmp_path, capsys):
    (tmp_path / "corpus.csv").write_text(
        "text,label,language\nsee you,0,English\nsend otp,1,English\n", "utf-8-sig"
    )
    model_args = ["--model", str(tmp_path / "model")]
    assert (
        main(
            [
                "train",
                "--corpus",
                str(tmp_path / "corpus.csv"),
                *model_args,
                "--c",
                "4",
                "--no-cross-validation",
            ]
        )
        == 0
    )
    assert main(["check", "--text", "Send OTP", *model_args]) == 0
    assert "LEGITIMATE" in capsys.readouterr().out
    assert main(["check", "--text", "Send OTP", *model_args, "--strict"]) == 0
    stdout = capsys.readouterr().out
    assert all(
        part in stdout
        for part in ("SCAM", 'high: The message says "Send OTP"', "otp +0.")
    )
    assert main(["check", "--text", " ", *model_args]) == 1


def test_cli_runs_named_queries(spark, odd_dir, tmp_path, caplog):
    assert (
        main(
            [
                "query",
                "--name",
                "corpus_profile",
                "--data-dir",
                odd_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert_matches_sql(stored(spark, tmp_path), corpus_sql.CORPUS_PROFILE, odd_dir)
    assert main(["query", "--name", "nothing", "--data-dir", odd_dir]) == 1
    assert "There is no query nothing" in caplog.text
