"""Learn a palette from the colours of detected objects using weighted k-means.

The table is scanned once into a histogram of at most 256**3 rows, regardless of table size.
Lloyd's algorithm then runs on the histogram in Spark. To converge in one or two iterations, it is
initialised from the best of several trials on a coarse 16 x 16 x 16 histogram.
"""

import numpy as np
from pyspark.sql import DataFrame

from sightlake.functions.colors import CHANNELS, PALETTE, is_valid_color
from sightlake.functions.expressions import with_sql_columns, aggregate_by
from sightlake.runtime import materialize

_RGB_COLUMNS = ("red", "green", "blue")
_CONVERGENCE_TOLERANCE = 1.5
_NUM_TRIALS = 8
_MAX_TRIAL_ITERATIONS = 40


def learn_palette(
    detections: DataFrame, num_colors: int = len(PALETTE), seed: int = 0
) -> DataFrame:
    """Return ``num_colors`` palette colours with their member counts and squared errors.

    Fewer are returned if the data has fewer distinct colours. With at least as many colours as the
    fixed palette, the total error never exceeds that of the fixed palette.
    """
    if num_colors < 1:
        raise ValueError("A palette needs at least one colour")
    valid_detections = detections.filter(is_valid_color(CHANNELS))
    histogram = materialize(aggregate_by(valid_detections, CHANNELS, n="count(*)"))
    fixed_palette = np.array(list(PALETTE.values()), float)[:num_colors]
    centroids, error = _refine_centroids(
        histogram,
        _select_initial_centroids(histogram, fixed_palette, num_colors, seed),
        num_colors,
    )
    if error > sum(
        row.squared_error
        for row in _compute_cluster_stats(histogram, fixed_palette).collect()
    ):
        centroids, _ = _refine_centroids(histogram, fixed_palette, num_colors)

    channel_exprs = (
        f"array({_double_literals(centroids[:, i])})[entry] AS {name}"
        for i, name in enumerate(_RGB_COLUMNS)
    )
    return _compute_cluster_stats(histogram, centroids).selectExpr(
        "row_number() OVER (ORDER BY members DESC, entry) AS color_no",
        *channel_exprs,
        "members",
        "squared_error",
    )


def _refine_centroids(
    histogram: DataFrame, centroids: np.ndarray, num_colors: int
) -> tuple[np.ndarray, float]:
    """Run Lloyd's algorithm to convergence, reseeding empty clusters with the farthest colours.

    Updating and reseeding both reduce the error, so the loop terminates.
    """
    while True:
        clusters = _compute_cluster_stats(histogram, centroids).collect()
        if not clusters:
            return centroids, 0.0
        means = np.array([[row[name] for name in _RGB_COLUMNS] for row in clusters])
        max_shift = np.linalg.norm(
            means - centroids[[row.entry for row in clusters]], axis=1
        ).max()
        new_centroids = []
        if len(means) < num_colors:
            candidates = _assign_clusters(histogram, means).filter("distance > 0")
            farthest = candidates.orderBy(["distance", *CHANNELS], ascending=False)
            new_centroids = farthest.select(*CHANNELS).take(num_colors - len(means))
        if not new_centroids and max_shift <= (
            _CONVERGENCE_TOLERANCE if len(means) == num_colors else 0
        ):
            return centroids, sum(row.squared_error for row in clusters)
        centroids = np.array(
            sorted([*map(tuple, means), *map(tuple, new_centroids)]), float
        )


def _assign_clusters(histogram: DataFrame, centroids: np.ndarray) -> DataFrame:
    def squared_distance_expr(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({channel} - {value!r}D, 2)"
            for channel, value in zip(CHANNELS, centroid)
        )

    with_distances = with_sql_columns(
        histogram,
        distances=f"array({', '.join(map(squared_distance_expr, centroids.tolist()))})",
    )
    return with_sql_columns(
        with_distances,
        distance="array_min(distances)",
        entry="int(array_position(distances, array_min(distances))) - 1",
    )


def _compute_cluster_stats(histogram: DataFrame, centroids: np.ndarray) -> DataFrame:
    return _compute_centroids(
        _assign_clusters(histogram, centroids), squared_error="sum(n * distance)"
    )


def _compute_centroids(assignments: DataFrame, **agg_exprs: str) -> DataFrame:
    mean_exprs = {
        name: f"sum(n * {channel}) / sum(n)"
        for name, channel in zip(_RGB_COLUMNS, CHANNELS)
    }
    return aggregate_by(
        assignments, ["entry"], **mean_exprs, members="sum(n)", **agg_exprs
    )


def _select_initial_centroids(
    histogram: DataFrame, fixed_palette: np.ndarray, num_colors: int, seed: int
) -> np.ndarray:
    bin_expr = " + ".join(
        f"({channel} div 16) * {16**i}" for i, channel in enumerate(CHANNELS)
    )
    bins = np.array(
        sorted(
            _compute_centroids(with_sql_columns(histogram, entry=bin_expr)).collect()
        ),
        float,
    )
    if len(bins) <= num_colors:
        return bins[:, 1:4] if len(bins) else fixed_palette
    points, weights = bins[:, 1:4], bins[:, 4]
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return sum((points[:, [i]] - centroids[:, i]) ** 2 for i in range(3))

    def run_trial(centroids: np.ndarray) -> tuple[float, np.ndarray]:
        while len(centroids) < num_colors:
            sampling_weights = weights * squared_distances(centroids).min(
                axis=1, initial=3 * 255**2
            )
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
        for _ in range(_MAX_TRIAL_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            cluster_weights = np.bincount(labels, weights, num_colors)[:, None]
            weighted_sums = np.column_stack(
                [
                    np.bincount(labels, weights * channel, num_colors)
                    for channel in points.T
                ]
            )
            centroids = np.divide(
                weighted_sums,
                cluster_weights,
                out=centroids.copy(),
                where=cluster_weights > 0,
            )
        return (
            float((weights * squared_distances(centroids).min(axis=1)).sum()),
            centroids,
        )

    initializations = [fixed_palette, *[np.empty((0, 3))] * _NUM_TRIALS]
    return min(map(run_trial, initializations), key=lambda result: result[0])[1]


def _double_literals(values: np.ndarray) -> str:
    return ", ".join(f"{value!r}D" for value in values.tolist())
