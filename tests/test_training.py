"""Test fitted models against the exact optimum, which ``brute_force`` computes with Newton's method."""

from __future__ import annotations

import math
import re
import statistics
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial

import pytest
from pyspark.sql.functions import col, lit, when
from luresift.model.stacking import stack
from luresift.model.training import fit_model, build_training_sets
from luresift.model.vocabulary import prepare_documents
from luresift.operators.splits import with_stable_split
from luresift.plans import corpus, corpus_sql, training
from luresift.plans.catalogue import discover_queries
from luresift.runtime import run_concurrently, create_local_df
from luresift.sources.tables import FEED_FILES, INBOX, LABELLED, REVIEWS
from tests import brute_force, odd_rows
from tests.support import (
    assert_same_rows,
    read_rows,
    run_sql,
    get_selected_cases,
    write_rows,
)

# Maximum absolute difference between a fitted probability and the exact optimum's.
TOLERANCE = 0.005


@cache
def folded_rows(data_dir: str) -> list[dict]:
    statement = f"SELECT * FROM labelled_sms JOIN ({corpus_sql.STRATIFIED_FOLDS}) USING (msg_id, label)"
    return run_sql(statement, data_dir).to_pylist()


def examples(rows) -> list[tuple]:
    return [(row["text"], row["label"]) for row in rows]


def held_out_scores(data_dir: str, fold: int, **settings) -> list[dict]:
    rows = folded_rows(data_dir)
    model = brute_force.fit(
        examples(row for row in rows if row["fold"] != fold), **settings
    )
    return [
        row | {"prob": model.probability(row["text"])}
        for row in rows
        if row["fold"] == fold
    ]


default_scores = cache(held_out_scores)


def assert_confusion(metrics, scored: list[dict]) -> None:
    """Assert that the confusion matrix matches ``scored``, allowing for rows within ``TOLERANCE`` of the threshold."""
    confusion = Counter((row["label"], row["prob"] > 0.5) for row in scored)
    borderline = sum(abs(row["prob"] - 0.5) < TOLERANCE for row in scored)
    counts = [metrics.tn, metrics.fp, metrics.fn, metrics.tp]
    assert counts == pytest.approx(
        [confusion[0, 0], confusion[0, 1], confusion[1, 0], confusion[1, 1]],
        abs=borderline,
    )
    assert metrics.n_test == sum(counts) == len(scored)


def f1(pairs) -> float:
    confusion = Counter(pairs)
    return (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
    )


def optimistic_f1(scored: list[dict], eps: float) -> float:
    """Return the F1 score after shifting each probability by ``eps`` towards its true label."""
    return f1(
        (row["label"], row["prob"] + (eps if row["label"] else -eps) > 0.5)
        for row in scored
    )


def parametrize_query_result(query_name: str, *datasets: str):
    """Parametrize a test with a training query's ``result`` and input ``data_dir`` for each of ``datasets``."""
    return pytest.mark.parametrize(
        "case", [(query_name, dataset) for dataset in datasets], ids=datasets
    )


@pytest.fixture(scope="module")
def results(request, spark):
    def run_query(name: str, data_dir: str) -> list:
        return getattr(training, name)(spark, data_dir).collect()

    cases = [params["case"] for params in get_selected_cases(request, "case")]
    with ThreadPoolExecutor(4) as pool:
        return {
            case: pool.submit(run_query, case[0], request.getfixturevalue(case[1]))
            for case in cases
        }


@pytest.fixture
def result(results, case) -> list:
    return results[case].result()


@pytest.fixture
def data_dir(request, case) -> str:
    return request.getfixturevalue(case[1])


@parametrize_query_result("fit_logistic_model", "sample_dir", "odd_dir")
def test_fit_minimizes_objective(result, data_dir):
    model = brute_force.LogisticModel.from_rows(result)
    rows = examples(folded_rows(data_dir))
    reference = brute_force.fit(rows)
    assert model.idf == pytest.approx(reference.idf)
    assert model.objective(rows) == pytest.approx(reference.objective(rows), rel=1e-5)


def test_large_training_set_is_partitioned_and_disables_concurrent_fits(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("luresift.model.training._MAX_ROWS_PER_TASK", 20)
    (train_set,) = build_training_sets(
        prepare_documents(LABELLED.load(spark, odd_dir)), [lit(True)]
    )
    with train_set.examples() as train_df:
        assert (train_df.rdd.getNumPartitions(), train_set.fits_at_once) == (
            math.ceil(train_set.n_rows / 20),
            1,
        )
        model = train_set.fit_logistic(train_df)
    assert model.intercept == pytest.approx(
        brute_force.fit(examples(folded_rows(odd_dir))).intercept, abs=0.01
    )


def test_empty_vocabulary_gives_zero_intercept(spark):
    df = create_local_df(
        spark, [(1, "", 0, None), (2, "!", 1, None), (3, "?", 1, None)], LABELLED.schema
    )
    assert fit_model(prepare_documents(df)).intercept == pytest.approx(0, abs=1e-3)


def test_warns_when_iteration_limit_is_reached(spark, odd_dir, caplog):
    (train_set,) = build_training_sets(
        prepare_documents(LABELLED.load(spark, odd_dir)), [lit(True)]
    )
    with train_set.examples() as train_df:
        train_set.fit_logistic(train_df)
        assert not caplog.text
        train_set.fit_logistic(train_df, max_iterations=2)
    assert "limit of 2 iterations" in caplog.text


@pytest.mark.parametrize("iterations", [2, 4])
def test_unconverged_fit_warns_with_valid_optimality_gap_bound(
    spark, odd_dir, caplog, iterations
):
    (train_set,) = build_training_sets(
        prepare_documents(LABELLED.load(spark, odd_dir)), [lit(True)]
    )
    with train_set.examples() as train_df:
        model = train_set.fit_logistic(train_df, max_iterations=iterations)
    labelled = examples(folded_rows(odd_dir))
    objective = brute_force.LogisticModel.from_rows(model.table().collect()).objective(
        labelled
    )
    gap_pct = 100 * (1 - brute_force.fit(labelled).objective(labelled) / objective)
    assert (
        0.1
        < gap_pct
        <= float(re.search(r"up to ([\d.]+)% above the minimum", caplog.text)[1])
    )


@parametrize_query_result("train_from_corpus_csv", "odd_dir")
def test_training_from_csv_preserves_row_order_and_duplicates(result, data_dir):
    csv_rows = [
        (text or None, label, language or None)
        for _, text, label, language in sorted(odd_rows.LABELLED)
    ]
    assert sorted(row[:4] for row in result) == [
        (i, *row) for i, row in enumerate(csv_rows) if row[1] in (0, 1)
    ]
    sorted_rows = sorted(folded_rows(data_dir), key=lambda row: row["msg_id"])
    assert [row.fold for row in sorted(result)] == [row["fold"] for row in sorted_rows]
    sizes = Counter(row.label for row in result)
    assert Counter(row.label for row in result if row.split == "test") == {
        y: round(n / 5) for y, n in sizes.items()
    }
    reference = brute_force.fit(
        [(row.text, row.label) for row in result if row.split == "train"]
    )
    assert all(
        row.scam_prob == pytest.approx(reference.probability(row.text), abs=TOLERANCE)
        for row in result
    )


@parametrize_query_result("train_scam_model", "sample_dir", "odd_dir")
def test_training_job_fits_on_train_split_only(result, data_dir):
    texts = {row["msg_id"]: row["text"] for row in folded_rows(data_dir)}
    reference = brute_force.fit(
        [(texts[row.msg_id], row.label) for row in result if row.split == "train"]
    )
    assert sorted(row.msg_id for row in result) == sorted(texts)
    for row in result:
        assert row.scam_prob == pytest.approx(
            reference.probability(texts[row.msg_id]), abs=TOLERANCE
        )
        assert row.pred == (row.scam_prob > 0.5)


@parametrize_query_result("holdout_recheck", "odd_dir")
def test_holdout_recheck_reproduces_test_metrics(result, data_dir):
    rechecked, reported = sorted(result)
    sizes = Counter(row["label"] for row in folded_rows(data_dir))
    assert (rechecked.stage, reported.stage) == ("recheck", "training")
    assert rechecked[1:] == reported[1:]
    assert (reported.n_total, reported.tp + reported.fn) == (
        sizes.total(),
        round(sizes[1] / 5),
    )


@parametrize_query_result("holdout_recheck", "larger_dir")
def test_holdout_accuracy_is_comparable_to_cross_validation(result, data_dir):
    scored = [row for fold in range(1, 6) for row in default_scores(data_dir, fold)]
    assert (
        result[0].accuracy
        >= statistics.mean(row["label"] == (row["prob"] > 0.5) for row in scored) - 0.05
    )


@parametrize_query_result("build_train_score", "larger_dir")
def test_pipeline_predictions_mostly_match_full_corpus_model(spark, result, data_dir):
    corpus_df = spark.createDataFrame(
        run_sql(f"SELECT text, label FROM ({corpus_sql.BUILD_CORPUS})", data_dir)
    )
    scored_df = fit_model(prepare_documents(corpus_df, key="text")).score(
        INBOX.load(spark, data_dir)
    )
    expected = dict(scored_df.select("sms_id", "pred").collect())
    assert statistics.mean(row.pred == expected[row.sms_id] for row in result) >= 0.95


@parametrize_query_result("cross_validate_f1", "sample_dir", "odd_dir")
def test_cross_validation_refits_full_pipeline_per_fold(result, data_dir):
    assert sorted(row.fold for row in result) == [1, 2, 3, 4, 5]
    for row in result:
        assert_confusion(row, held_out_scores(data_dir, row.fold))
        assert row.mean_f1 == pytest.approx(
            statistics.mean(other.f1 for other in result)
        )
        assert row.std_f1 == pytest.approx(
            statistics.pstdev(other.f1 for other in result)
        )


@parametrize_query_result("tune_regularization", "sample_dir")
def test_regularization_tuning_selects_best_c(result, data_dir):
    rows = sorted(result)
    assert [(row.trial, row.c_value) for row in rows] == [(1, 0.5), (2, 2.0), (3, 8.0)]
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: round(row.mean_f1, 12))
    ]
    for row in rows:
        folds = [held_out_scores(data_dir, fold, c=row.c_value) for fold in range(1, 6)]
        lower, upper = (
            statistics.mean(optimistic_f1(fold, eps) for fold in folds)
            for eps in (-TOLERANCE, TOLERANCE)
        )
        assert lower - 1e-12 <= row.mean_f1 <= upper + 1e-12
        assert row.n_rows == sum(map(len, folds))


@parametrize_query_result("feature_block_comparison", "sample_dir", "odd_dir")
def test_fits_separate_model_per_feature_set(result, data_dir):
    metrics = {(row.feature_set, row.language): row for row in result}
    for feature_set, blocks in {
        "word": ["word"],
        "char": ["char"],
        "both": ["word", "char"],
    }.items():
        by_language = {}
        for row in held_out_scores(
            data_dir, 5, limits={block: brute_force.LIMITS[block] for block in blocks}
        ):
            by_language.setdefault(
                "unknown" if row["language"] is None else row["language"], []
            ).append(row)
        for language, scored in by_language.items():
            assert_confusion(metrics.pop((feature_set, language)), scored)
    assert not metrics


@parametrize_query_result("cross_source_evaluation", "sample_dir")
def test_external_sources_are_used_for_evaluation_only(result, data_dir):
    corpus_rows = run_sql(corpus_sql.BUILD_CORPUS, data_dir).to_pylist()
    reference = brute_force.fit(
        examples(row for row in corpus_rows if row["source"] == "curated")
    )
    assert {row.source for row in result} == {row["source"] for row in corpus_rows} - {
        "curated"
    }
    for metrics in result:
        rows = [row for row in corpus_rows if row["source"] == metrics.source]
        assert_confusion(
            metrics,
            [row | {"prob": reference.probability(row["text"])} for row in rows],
        )


@parametrize_query_result("retrain_with_reviews", "odd_dir")
def test_retraining_uses_corpus_merged_with_reviews(result, data_dir):
    old_model = brute_force.LogisticModel.from_rows(odd_rows.MODEL_TERMS)
    new_model = brute_force.fit(
        examples(run_sql(corpus_sql.MERGE_REVIEWS_INTO_CORPUS, data_dir).to_pylist())
    )
    texts = {
        row[0]: row[3]
        for row in read_rows(INBOX, data_dir)
        if row[3] not in odd_rows.BLANK_TEXTS
    }
    assert sorted(row.sms_id for row in result) == sorted(texts)
    for row in result:
        assert row.old_prob == pytest.approx(old_model.probability(texts[row.sms_id]))
        assert row.new_prob == pytest.approx(
            new_model.probability(texts[row.sms_id]), abs=TOLERANCE
        )
        assert (
            row.shift
            == ["same", "to_scam", "to_legitimate"][
                (row.new_prob > 0.5) - (row.old_prob > 0.5)
            ]
        )


@parametrize_query_result("compare_classifiers", "larger_dir")
def test_all_classifiers_have_held_out_f1_comparable_to_logistic_regression(
    result, data_dir
):
    folds = {
        row.classifier: [
            other for other in result if other.classifier == row.classifier
        ]
        for row in result
    }
    mean_f1 = {
        name: statistics.mean(row.f1 for row in rows) for name, rows in folds.items()
    }
    sizes = {(len(rows), sum(row.n_test for row in rows)) for rows in folds.values()}
    assert sizes == {(5, len(folded_rows(data_dir)))}
    assert len(mean_f1) == 5
    assert mean_f1["logistic_regression"] > 0.9
    assert min(mean_f1.values()) > 0.85 * mean_f1["logistic_regression"]
    for row in folds["logistic_regression"]:
        assert_confusion(row, default_scores(data_dir, row.fold))


def test_holdout_fold_does_not_leak_into_stacked_model(spark, odd_dir):
    holdout_ids = [row["msg_id"] for row in folded_rows(odd_dir) if row["fold"] == 5]
    labelled_df = LABELLED.load(spark, odd_dir)
    is_altered = col("msg_id").isin(holdout_ids[::2])
    altered_df = labelled_df.withColumn(
        "text", when(is_altered, "urgent prize").otherwise(col("text"))
    )
    stacked_dfs = run_concurrently(
        spark, [partial(stack, labelled_df), partial(stack, altered_df)]
    )
    assert_same_rows(*(df.filter(~is_altered) for df in stacked_dfs))


@parametrize_query_result("stacked_boosted_model", "larger_dir")
def test_stacking_preserves_base_probabilities_with_comparable_f1(result, data_dir):
    expected = {row["msg_id"]: row["prob"] for row in default_scores(data_dir, 5)}
    assert {row.msg_id: row.base_prob for row in result} == pytest.approx(
        expected, abs=TOLERANCE
    )
    assert all(
        0 <= row.stacked_prob <= 1 and row.pred == (row.stacked_prob > 0.5)
        for row in result
    )
    assert (
        f1((row.label, row.pred) for row in result)
        > f1((row.label, row.base_prob > 0.5) for row in result) - 0.03
    )


@pytest.mark.parametrize(
    "query", [training.compare_classifiers, training.stacked_boosted_model]
)
@pytest.mark.parametrize("texts", [("see you", "send otp"), ("", "!")])
def test_trains_with_five_rows_per_class(spark, tmp_path, query, texts):
    write_rows(
        LABELLED,
        [(i, texts[i % 2], i % 2, None) for i in range(10)],
        LABELLED.under(str(tmp_path)),
    )
    assert query(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if hasattr(training, name)]
)
def test_missing_class_skips_training_and_warns(spark, tmp_path, caplog, name):
    data_dir = odd_rows.write_tables(tmp_path)
    write_rows(
        LABELLED,
        [row for row in odd_rows.LABELLED if row[2] != 1],
        LABELLED.under(data_dir),
    )
    for table in (FEED_FILES, REVIEWS):
        write_rows(table, [], table.under(data_dir))
    expected = ["deployed"] if name == "validate_and_promote_model" else []
    assert [
        row[0] for row in getattr(training, name)(spark, data_dir).collect()
    ] == expected
    assert "Class Scam has 0 rows" in caplog.text


@parametrize_query_result("calibrate_and_score", "odd_dir")
def test_calibration_uses_out_of_fold_scores(result, data_dir):
    expected = {
        row["msg_id"]: row["prob"]
        for fold in range(1, 6)
        for row in default_scores(data_dir, fold)
    }
    actual = {row.row_id: row.raw_prob for row in result if row.origin == "labelled"}
    assert actual == pytest.approx(expected, abs=TOLERANCE)
    assert {row.origin for row in result} == {"labelled", "inbox"}


@parametrize_query_result("metric_confidence_intervals", "odd_dir")
def test_confidence_intervals_pair_deployed_and_out_of_fold_predictions(
    result, data_dir
):
    deployed_model = brute_force.LogisticModel.from_rows(odd_rows.MODEL_TERMS)
    cell_counts = Counter()
    for row in (row for fold in range(1, 6) for row in default_scores(data_dir, fold)):
        cell = (
            4 * row["label"]
            + 2 * (deployed_model.probability(row["text"]) > 0.5)
            + (row["prob"] > 0.5)
        )
        cell_counts.update(
            [
                (None, cell),
                ("unknown" if row["language"] is None else row["language"], cell),
            ]
        )
    assert len(result) == 12 * len({language for language, _ in cell_counts})
    assert all(
        row.cells == [cell_counts[row.language, cell] for cell in range(8)]
        for row in result
    )


@parametrize_query_result("tune_vocabulary_size", "odd_dir")
def test_spark_ml_cross_validator_refits_vocabulary_per_fold(result, data_dir):
    assert [
        row.is_best for row in sorted(result, key=lambda row: (-row.mean_f1, row[0]))
    ] == [True, False]
    for row in result:
        limits = {"word": row.max_word_terms, "char": row.max_char_terms}
        folds = [held_out_scores(data_dir, fold, limits=limits) for fold in range(1, 6)]
        lower, upper = (
            statistics.mean(optimistic_f1(fold, eps) for fold in folds)
            for eps in (-TOLERANCE, TOLERANCE)
        )
        assert lower - 1e-9 <= row.mean_f1 <= upper + 1e-9


@parametrize_query_result("family_split_evaluation", "odd_dir")
def test_family_split_evaluates_only_on_unseen_families(spark, result, data_dir):
    families_df = corpus.template_families(spark, data_dir).withColumnRenamed(
        "split", "by_row"
    )
    split_df = with_stable_split(families_df, by="family_id").withColumnRenamed(
        "split", "by_family"
    )
    texts = {row["msg_id"]: row["text"] for row in folded_rows(data_dir)}
    rows = [row.asDict() | {"text": texts[row.msg_id]} for row in split_df.collect()]
    assert len({(row["family_id"], row["by_family"]) for row in rows}) == len(
        {row["family_id"] for row in rows}
    )
    assert {row[:2] for row in result} >= {
        ("by_family", "all"),
        ("by_row", "all"),
        ("by_row", "with_relative"),
    }
    for metrics in result:
        model = brute_force.fit(
            examples(row for row in rows if row[metrics.split_kind] == "train")
        )
        leak_flags = {
            "all": (True, False),
            "with_relative": (True,),
            "without_relative": (False,),
        }[metrics.test_rows]
        test_rows = (
            row
            for row in rows
            if row[metrics.split_kind] == "test" and row["leaked"] in leak_flags
        )
        assert_confusion(
            metrics,
            [row | {"prob": model.probability(row["text"])} for row in test_rows],
        )
