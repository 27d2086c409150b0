import numpy as np
import pytest

from sightlake.llm import quality, queries
from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df, prose, same_rows

LABEL_SCHEMA = "doc_id long, quality int"


def spam(seed, length):
    """Generate deliberately corrupted text to use as a low-quality example."""
    return prose(seed, length).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def training():
    return [(100 + i, (prose if i % 3 else spam)(i, 20 + i)) for i in range(120)]


@pytest.fixture(scope="module")
def model(spark, training):
    labels = [(100 + i, int(i % 3 > 0)) for i in range(120)]
    labels += [labels[0], (None, 1), (4, None), (5, 7), (999, 0)]
    docs_df = make_documents_df(spark, [*training, *EDGE_CASE_ROWS])
    return quality.train_quality_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)
    )


def test_held_out_labels_are_predicted_with_calibrated_scores(spark, corpus_dir, table):
    labels = dict(table("labels", "doc_id", "quality"))
    predictions = queries.quality_scores(spark, corpus_dir).collect()
    assert len(predictions) == len(table("documents", "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) >= 0.97
    assert np.mean([(row.score - labels[row.doc_id]) ** 2 for row in held_out]) < 0.02
    training_ids = {
        row.doc_id for row in queries.read_training_labels(spark, corpus_dir).collect()
    }
    assert training_ids == labels.keys() - {row.doc_id for row in held_out}


def test_distributed_ridge_regression_matches_local_solution(model, training):
    features = model.features(
        np.array([quality.compute_document_statistics(text) for _, text in training])
    )
    targets = np.arange(120) % 3 > 0
    expected = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(features.shape[1]), features.T @ targets
    )
    assert model.weights == pytest.approx(expected, abs=1e-8)


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    features = quality.FourierFeatures(
        rng.standard_normal((3, 20_000)), rng.uniform(0, 6.283, 20_000)
    )
    points = rng.standard_normal((5, 3))
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert features(points) @ features(points).T - 1 == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_pools_adjacent_violators():
    curve = quality.fit_isotonic_curve(
        np.arange(4.0), np.array([0.0, 1.0, 0.0, 1.0]), np.array([1, 1, 3, 2])
    )
    assert [values.tolist() for values in curve] == [[0.0, 1.75, 3.0], [0.0, 0.25, 1.0]]


def test_edge_case_scores_depend_only_on_text(spark, model, no_docs):
    docs_df = make_documents_df(spark, [*EDGE_CASE_ROWS, (20, spam(500, 70))])
    scored = quality.score_quality(docs_df, model).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in scored
    )
    assert scores[1] == scores[2] and scores[20] < 0.1 and scores[6] > 0.9

    filtered_df = quality.filter_by_quality(docs_df, model, min_score=scores[6])
    expected = [(row.doc_id, "extra") for row in scored if row.score >= scores[6]]
    assert same_rows(filtered_df.select("doc_id", "score").collect(), expected)
    assert quality.score_quality(no_docs, model).collect() == []


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1)], 1.0)])
def test_insufficient_labels_produce_constant_score(spark, odd_docs, labels, score):
    model = quality.train_quality_model(
        odd_docs, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert {row.score for row in quality.score_quality(odd_docs, model).collect()} == {
        score
    }
