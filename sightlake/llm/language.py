"""Language identification using a nearest-centroid classifier over TF-IDF vectors.

Each text is represented as the normalized TF-IDF vector of its hashed character 1- to 3-grams.
Spherical k-means fits a few centroids per language to cover its scripts and styles. A text is assigned
the language of the centroid with the highest cosine similarity, and is rejected as an outlier if it is
farther away than nearly all training texts of that language and of similar length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    avg,
    broadcast,
    col,
    greatest,
    percentile_approx,
    row_number,
    when,
    xxhash64,
)

from sightlake.llm import ragged, texts
from sightlake.runtime import scratch_tables

UNDETERMINED = "und"

_HASH_BITS = 14
_DIMENSIONS = 2**_HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# The model is broadcast to every task, so cap its size at 256 MB.
_MAX_CENTROIDS = 4096
# Texts are compared with others of similar length, using power-of-two length buckets.
_NUM_LENGTH_BUCKETS = 32
_LETTER = regex.compile(r"\p{L}")
_PREDICTION_SCHEMA = (
    "centroid int, nearest string, similarity double, band int, rejected boolean"
)


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, unit-norm centroids with their languages, and rejection radii per length bucket."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    radii: dict[str, np.ndarray]

    def nearest(self, text: str) -> tuple[int | None, str, float, int, bool]:
        """Return (nearest centroid index, language, cosine similarity, length bucket, rejected flag)."""
        bucket = min(len(text).bit_length(), _NUM_LENGTH_BUCKETS - 1)
        if not self.languages or not _LETTER.search(text):
            return None, UNDETERMINED, 0.0, bucket, True
        ngrams, weights = _compute_tfidf(text, self.idf)
        similarities = weights @ self.centroids.take(ngrams, axis=0)
        best_index = int(similarities.argmax())
        language = self.languages[best_index]
        similarity = min(1.0, round(float(similarities[best_index]), 6))
        is_outlier = (
            language in self.radii and 1 - similarity > self.radii[language][bucket]
        )
        return best_index, language, similarity, bucket, bool(is_outlier)


def train_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    rejection_rate: float = 0.01,
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies and rejection radii are computed from all such rows, including duplicates.
    Centroids are fitted on at most ``sample_per_language`` distinct texts per language. The radii
    reject about ``rejection_rate`` of the training texts. If no rows qualify, the model has no languages.
    """
    spark = docs.sparkSession
    labeled = docs.select(
        col("lang").cast("string").alias("lang"), texts.sanitized_text().alias("text")
    )
    labeled = labeled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    with scratch_tables(spark, "language") as materialize:
        sample = materialize(
            _sample_by_language(
                labeled, sample_per_language, _MAX_CENTROIDS // centroids_per_language
            )
        )
        model = _fit_centroids(sample, _compute_idf(labeled), centroids_per_language)
        model = _drop_impure_centroids(sample, model)
    return replace(
        model, radii=_compute_rejection_radii(labeled, model, rejection_rate)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add three language prediction columns, replacing any existing columns with the same names.

    ``nearest_language`` is the language of the nearest centroid, with ties broken alphabetically, and
    ``similarity`` is its cosine similarity. ``language`` is the same as ``nearest_language``, or
    ``und`` if the text is rejected as an outlier. If the text is null or has no letters, or the model
    has no languages, both are ``und`` and the similarity is 0. The prediction depends only on the
    text, which is never truncated.
    """
    prediction = _predict_nearest_centroid(docs.sparkSession, model)
    return docs.withColumns(
        {
            "nearest_language": prediction["nearest"],
            "similarity": prediction["similarity"],
            "language": when(prediction["rejected"], UNDETERMINED).otherwise(
                prediction["nearest"]
            ),
        }
    )


def _predict_nearest_centroid(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(vars(model))
    fields = {
        "centroid": pa.int32(),
        "nearest": pa.string(),
        "similarity": pa.float64(),
        "band": pa.int32(),
        "rejected": pa.bool_(),
    }

    @arrow_udf(_PREDICTION_SCHEMA)
    def nearest_centroid(batch: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        return pa.array(
            [local_model.nearest(text.as_py()) for text in batch], pa.struct(fields)
        )

    return nearest_centroid(texts.sanitized_text())


def _sample_by_language(
    labeled: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Sample each language's distinct texts with the smallest hashes, prefiltering to limit the shuffle."""
    hashed = labeled.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    cutoff = greatest(F.min("draw"), 2 * sample_size / approx_count_distinct("draw"))
    cutoffs = hashed.groupBy("lang").agg(cutoff).take(max_languages + 1)
    if len(cutoffs) > max_languages:
        raise ValueError(
            f"The centroids of more than {max_languages} languages do not fit one model"
        )
    cutoffs = labeled.sparkSession.createDataFrame(
        cutoffs, "lang string, cutoff double"
    )
    candidates = (
        hashed.join(broadcast(cutoffs), "lang").filter("draw <= cutoff").distinct()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return candidates.select("lang", "text", rank.alias("place")).filter(
        col("place") <= sample_size
    )


def _compute_idf(labeled: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        doc_counts = np.zeros(_DIMENSIONS + 1, dtype=np.int64)
        for batch in batches:
            doc_counts[-1] += len(batch)
            for text in batch["text"]:
                doc_counts[_count_ngrams(text.as_py())[0]] += 1
        nonzero_indices = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"gram": nonzero_indices, "documents": doc_counts[nonzero_indices]}
        )

    partial_counts = labeled.select("text").mapInArrow(
        count_partition, "gram long, documents long"
    )
    doc_counts = np.zeros(_DIMENSIONS + 1)
    for ngram, count in partial_counts.groupBy("gram").sum("documents").collect():
        doc_counts[ngram] = count
    return (1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))).astype(np.float32)


def _fit_centroids(sample: DataFrame, idf: np.ndarray, k: int) -> LanguageModel:
    def cluster_language(group: pa.Table) -> pa.Table:
        vectors = np.zeros((len(group), _DIMENSIONS), dtype=np.float32)
        for vector, text in zip(vectors, group.sort_by("place")["text"]):
            np.put(vector, *_compute_tfidf(text.as_py(), idf))
        centers = _spherical_kmeans(vectors, k)
        return pa.table(
            {
                "lang": group["lang"][: len(centers)],
                "number": np.arange(len(centers)),
                "center": ragged.to_list_array(
                    centers.ravel(), np.full(len(centers), _DIMENSIONS)
                ),
            }
        )

    schema = "lang string, number long, center array<float>"
    centroid_rows = sorted(
        sample.groupBy("lang").applyInArrow(cluster_language, schema).collect()
    )
    centroids = np.array([row.center for row in centroid_rows], np.float32).reshape(
        -1, _DIMENSIONS
    )
    return LanguageModel(
        idf, centroids.T.copy(), tuple(row.lang for row in centroid_rows), {}
    )


def _spherical_kmeans(
    vectors: np.ndarray, k: int, num_iterations: int = 15
) -> np.ndarray:
    """Return up to ``k`` unit-norm centers, largest cluster first. Expects unit vectors in random order."""
    centers = vectors[:k]
    for _ in range(num_iterations):
        assignments = (vectors @ centers.T).argmax(axis=1)
        cluster_ids, cluster_sizes = np.unique(assignments, return_counts=True)
        membership = (
            assignments == cluster_ids[np.argsort(-cluster_sizes, kind="stable"), None]
        )
        sums = membership.astype(np.float32) @ vectors
        centers = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centers


def _drop_impure_centroids(sample: DataFrame, model: LanguageModel) -> LanguageModel:
    """Drop centroids that mostly match other languages, such as clusters of mislabeled texts.

    The centroid of each language's largest cluster is always retained.
    """
    predictions = sample.select(
        "lang", _predict_nearest_centroid(sample.sparkSession, model).alias("found")
    )
    is_correct = (col("found.nearest") == col("lang")).cast("int")
    purity = dict(predictions.groupBy("found.centroid").agg(avg(is_correct)).collect())
    retained_indices = [
        centroid
        for centroid, language in enumerate(model.languages)
        if purity.get(centroid, 0) > 0.5 or model.languages.index(language) == centroid
    ]
    languages = tuple(model.languages[centroid] for centroid in retained_indices)
    return replace(
        model,
        centroids=model.centroids.take(retained_indices, axis=1),
        languages=languages,
    )


def _compute_rejection_radii(
    labeled: DataFrame, model: LanguageModel, rejection_rate: float
) -> dict[str, np.ndarray]:
    """Compute cosine distance thresholds per language and length bucket from correctly classified texts."""
    predictions = labeled.select(
        "lang", _predict_nearest_centroid(labeled.sparkSession, model).alias("found")
    )
    distance = when(col("found.nearest") == col("lang"), 1 - col("found.similarity"))
    distance_quantile = percentile_approx(distance, 1 - rejection_rate).alias("radius")
    bucket_radii = predictions.groupBy("lang", "found.band").agg(distance_quantile)
    radii_by_language: dict[str, list[tuple[int, float]]] = {}
    for language, bucket, radius in sorted(bucket_radii.dropna().collect()):
        radii_by_language.setdefault(language, []).append((bucket, radius))
    buckets = np.arange(_NUM_LENGTH_BUCKETS)
    return {
        language: np.interp(buckets, *zip(*radii))
        for language, radii in radii_by_language.items()
    }


def _compute_tfidf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's hashed n-grams and L2-normalized TF-IDF weights, using sublinear term frequency."""
    ngrams, counts = _count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[ngrams]
    return ngrams, weights / np.sqrt(weights @ weights)


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Count hashed character 1- to 3-grams after lowercasing and collapsing non-letter runs to a space."""
    code_points = texts.code_points(f" {text.lower()} ")
    is_letter = texts.classify_code_points(code_points) <= texts.UPPER
    keep_mask = is_letter | np.concatenate([[True], is_letter[:-1]])
    code_points = np.where(is_letter, code_points, ord(" "))[keep_mask]
    unigrams = code_points * _HASH_MULTIPLIER
    bigrams = (unigrams[:-1] ^ code_points[1:]) * _HASH_MULTIPLIER
    trigrams = (bigrams[:-1] ^ code_points[2:]) * _HASH_MULTIPLIER
    counts = np.bincount(
        np.concatenate([unigrams, bigrams, trigrams]) >> (32 - _HASH_BITS)
    )
    ngrams = np.flatnonzero(counts > 0)
    return ngrams, counts[ngrams]
