"""Test the rule ensemble on held-out data and check its Spark expression against its rules."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from staymart.llm import queries
from staymart.llm.logistic import fit_logistic, sigmoid
from staymart.llm.quality_classifier import score_quality, train_classifier
from staymart.llm.rule_ensemble import fit_rules, holds
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import create_df

LABELS_SCHEMA = "doc_id long, quality int"


def generate_labelled_data(seed: int, n_rows: int) -> tuple[dict, np.ndarray]:
    features = dict(zip("abcdef", np.random.default_rng(seed).random((6, n_rows))))
    return features, 1.0 * (
        (features["a"] > 0.4) & (features["b"] <= 0.7) | (features["c"] > 0.9)
    )


def test_lasso_satisfies_optimality_conditions():
    features, labels = generate_labelled_data(1, 500)
    feature_matrix = np.column_stack([*features.values()]) - 0.5
    weights, intercept = fit_logistic(feature_matrix, labels, np.ones(500), lasso=0.02)
    gradient = (
        feature_matrix.T
        @ (labels - sigmoid(feature_matrix @ weights + intercept))
        / 500
    )
    is_active = weights != 0
    assert 0 < is_active.sum() < 4 and np.all(np.abs(gradient[~is_active]) <= 0.02)
    assert gradient[is_active] == pytest.approx(
        0.02 * np.sign(weights[is_active]), abs=1e-5
    )


def test_sparse_ensemble_learns_known_condition_and_compiles_to_spark(spark):
    model, (features, labels) = fit_rules(
        *generate_labelled_data(1, 2_000)
    ), generate_labelled_data(2, 500)
    logits = model.intercept + sum(
        w * holds(rule, features) for rule, w in model.weights.items()
    )
    assert len(model.weights) < 30 and np.mean((logits > 0) == labels) > 0.97
    features_df = create_df(
        spark, ", ".join(f"{name} double" for name in features), zip(*features.values())
    )
    probability_col = model.probability({name: col(name) for name in features})
    assert_same_rows(
        features_df.select("a", probability_col),
        zip(features["a"].tolist(), sigmoid(logits).tolist()),
    )


def test_handles_edge_case_documents_and_labels(spark):
    # Every other text is deliberately corrupted.
    rows = [
        (200 + n, generate_text(n, 30 + n).replace(" ", " " if n % 2 else "%% "))
        for n in range(60)
    ]
    labels = [(200 + n, n % 2) for n in range(40)] * 2 + [
        (None, 1),
        (0, None),
        (1, 7),
        (999, 0),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, *make_edge_case_rows()])
    )
    model = train_classifier(
        docs_df, create_df(spark, LABELS_SCHEMA, labels), sample_rows=30
    )
    scored_rows = score_quality(docs_df, model).collect()
    assert len(scored_rows) == len(rows) + len(make_edge_case_rows()) and all(
        0 < row.score < 1 for row in scored_rows
    )
    assert all(
        row.predicted == row.doc_id % 2
        for row in scored_rows
        if (row.doc_id or 0) >= 200
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = create_documents_df(spark, [generate_text(1), None])
    model = train_classifier(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    assert_same_rows(
        score_quality(docs_df, model).select("score", "predicted"), [(score, 1)] * 2
    )
    assert score_quality(create_documents_df(spark, []), model).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    scores_df = queries.quality_scores(spark, data_dir)
    labelled_df = queries.read_corpus_table(spark, data_dir, "labels").join(
        scores_df, "doc_id"
    )
    held_out = collect_sorted_rows(
        labelled_df.filter("held_out").select("quality", "predicted")
    )
    assert (
        sum(label == predicted for label, predicted in held_out)
        >= 0.97 * len(held_out)
        > 50
    )

    flipped_labels_df = labelled_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores_df)
