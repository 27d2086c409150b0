"""Quality classification using kernel ridge regression on document statistics and isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training needs
only the normal equations, which each partition accumulates independently. The equations are summed
per fold, so every labeled document gets an out-of-fold score. Calibration is fitted on those scores.
"""

import math
import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from sightlake.llm import ragged, texts
from sightlake.runtime import is_broadcastable, scratch_tables

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "upper_share",
    "digit_share",
    "pause_share",
    "symbol_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_phrase_share",
    "repeated_line_share",
)
_NUM_FOLDS = 5
_ROWS_PER_TASK = 500_000
# Calibration histogram bins per unit of raw score. Targets are 0 and 1; the bins cover [-1, 2].
_SCORE_BINS = 500


@dataclass(frozen=True)
class FourierFeatures:
    """Random feature map whose inner products approximate a Gaussian kernel on the statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return one feature row per document, with a constant intercept column appended."""
        cosines = np.cos(statistics @ self.frequencies + self.phases)
        return np.column_stack(
            [cosines * math.sqrt(2 / len(self.phases)), np.ones(len(cosines))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a monotonic calibration curve that maps raw scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality. The text must not be null."""

        @arrow_udf("double")
        def quality(batch: pa.Array) -> pa.Array:
            scores = self.features(_compute_statistics_matrix(batch)) @ self.weights
            return pa.array(
                np.interp(scores, self.raw_scores, self.probabilities).round(9)
            )

        return quality(text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 384,
    bandwidth: float = 4.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on the documents that have a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Features come from the text only, and null text is treated as empty. Null IDs and other label
    values are ignored, multiple labels for an ID are averaged, and documents are not deduplicated.
    With no labeled documents, every score is 0.5. ``bandwidth`` is the kernel width in standard
    deviations of the statistics, and ``penalty`` is the L2 regularization strength.
    """
    spark = docs.sparkSession
    with scratch_tables(spark, "quality") as materialize:
        labels_by_doc = labels.filter(col("quality").cast("double").isin(0, 1)).groupBy(
            "doc_id"
        )
        targets = materialize(
            labels_by_doc.agg(avg(col("quality").cast("double")).alias("target"))
        )
        examples = materialize(
            _build_training_examples(texts.select_id_and_text(docs), targets)
        )
        n_examples = examples.count()
        features = _sample_fourier_features(examples, n_features, bandwidth, seed)
        if not n_examples:
            return QualityModel(
                features, np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5)
            )

        # Every partition shuffles its own partial sums, so coalesce into fewer, larger partitions.
        n_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(n_examples / _ROWS_PER_TASK),
        )
        examples = examples.coalesce(n_partitions)
        fold_equations = _compute_normal_equations(examples, features)
        total = fold_equations.sum(axis=0)
        fold_weights = np.array(
            [_solve_ridge(total - held_out, penalty) for held_out in fold_equations]
        )
        curve = fit_isotonic_curve(
            *_compute_score_histogram(examples, features, fold_weights)
        )
        return QualityModel(features, _solve_ridge(total, penalty), *curve)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace a ``score`` column with each document's quality score, from 0 to 1.

    The score depends only on the document's full text. Null text is scored as an empty string.
    """
    return docs.withColumn("score", model.score(texts.sanitized_text()))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.7
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    return docs.filter(model.score(texts.sanitized_text()) >= min_score)


def compute_document_statistics(text: str) -> list[float]:
    """Compute ``STATISTICS`` for a text. Ratios are square-root transformed to spread out small values."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    lines = [line for line in text.splitlines() if line.strip()]
    kind_counts = np.bincount(
        texts.classify_code_points(texts.code_points(text)),
        minlength=len(texts.CHARACTER_KINDS),
    )
    n_non_space = len(text) - kind_counts[texts.SPACE]
    word_counts = Counter(words)
    lengths = [len(words), n_non_space / len(words), len(words) / len(lines)]
    ratios = [
        *(
            kind_counts[[texts.UPPER, texts.DIGIT, texts.PAUSE, texts.SYMBOL]]
            / n_non_space
        ),
        len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        (len(words[2:]) - len(set(zip(words, words[1:], words[2:])))) / len(words),
        1 - len(set(lines)) / len(lines),
    ]
    return [*map(math.log, lengths), *map(math.sqrt, ratios)]


def fit_isotonic_curve(
    scores: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ascending scores; return each pool's mean score and target."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, targets * counts, counts]):
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, target_sums, sizes = np.array(pools).T
    return score_sums / sizes, np.clip(target_sums / sizes, 0, 1)


def _build_training_examples(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``statistics``, ``target`` and ``fold`` for labeled documents, without shuffling text."""

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _compute_statistics_matrix(batch["text"]).ravel()
            statistics = ragged.to_list_array(
                values, np.full(len(batch), len(STATISTICS))
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": statistics})

    if is_broadcastable(targets):
        targets = broadcast(targets)
        docs = docs.join(targets, "doc_id", "left_semi")
    doc_statistics = docs.mapInArrow(
        compute_statistics, "doc_id long, statistics array<double>"
    )
    fold = pmod(xxhash64("doc_id"), lit(_NUM_FOLDS)).alias("fold")
    return doc_statistics.join(targets, "doc_id").select("statistics", "target", fold)


def _sample_fourier_features(
    examples: DataFrame, n_features: int, bandwidth: float, seed: int
) -> FourierFeatures:
    columns = (col("statistics")[i] for i in range(len(STATISTICS)))
    stddevs = np.array(
        [value or 0.0 for value in examples.agg(*map(stddev_pop, columns)).first()]
    )
    # The lower bound prevents a near-constant statistic from dominating the kernel.
    length_scales = bandwidth * np.maximum(stddevs.round(9), 0.05)
    rng = np.random.default_rng(seed)
    frequencies = (
        rng.standard_normal((len(length_scales), n_features)) / length_scales[:, None]
    )
    return FourierFeatures(frequencies, rng.uniform(0, 2 * math.pi, n_features))


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return each fold's feature Gram matrix, with the right-hand side appended as the last column."""
    n_weights = len(features.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_NUM_FOLDS, n_weights, n_weights + 1))
        for batch in batches:
            rows = np.column_stack(
                [features(_read_statistics_matrix(batch)), batch["target"]]
            )
            for fold in range(_NUM_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        equations = ragged.to_list_array(
            sums.ravel(), np.full(_NUM_FOLDS * n_weights, n_weights + 1)
        )
        yield pa.record_batch(
            {"number": np.arange(len(equations)), "equation": equations}
        )

    partial_sums = examples.mapInArrow(
        sum_partition, "number long, equation array<double>"
    )
    totals = dict(
        partial_sums.groupBy("number")
        .agg(Summarizer.sum(array_to_vector("equation")))
        .collect()
    )
    return np.array([totals[i].toArray() for i in sorted(totals)]).reshape(
        _NUM_FOLDS, n_weights, -1
    )


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _compute_score_histogram(
    examples: DataFrame, features: FourierFeatures, weights: np.ndarray
) -> np.ndarray:
    """Bin the out-of-fold scores and return three rows: bin centers, mean targets and document counts."""

    def bin_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores_by_fold = features(_read_statistics_matrix(batch)) @ weights.T
            raw_scores = scores_by_fold[np.arange(len(batch)), batch["fold"].to_numpy()]
            binned_scores = (
                np.round(np.clip(raw_scores, -1, 2) * _SCORE_BINS) / _SCORE_BINS
            )
            yield pa.record_batch({"step": binned_scores, "target": batch["target"]})

    bins = examples.mapInArrow(bin_scores, "step double, target double").groupBy("step")
    return np.array(sorted(bins.agg(avg("target"), count("*")).collect())).T


def _compute_statistics_matrix(batch: pa.Array) -> np.ndarray:
    return np.array(
        [compute_document_statistics(text.as_py()) for text in batch]
    ).reshape(-1, len(STATISTICS))


def _read_statistics_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
