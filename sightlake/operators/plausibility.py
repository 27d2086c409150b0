"""Model the feature distribution of each class to identify likely misdetections.

The model is Gaussian naive Bayes over a box's size, shape, position and colour. Training is a
single aggregation. Unlike in MLlib, each class's variance is shrunk toward the global variance,
because a misspelt class with two rows would otherwise be predicted with certainty for every
similar box.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sightlake.functions.colors import CHANNELS
from sightlake.functions.expressions import with_sql_columns, aggregate_by
from sightlake.runtime import materialize

# Maximum number of classes held in memory at once; larger models are scored in several passes.
MAX_CLASSES_PER_PASS = 100_000

# Features use the corner columns, which cleaning validates, and tolerate a frame size of 0.
_WIDTH, _HEIGHT = (f"greatest(double({axis}_max) - {axis}_min, 1D)" for axis in "xy")
_FRAME_WIDTH = "greatest(frame_width, x_max, 1)"
_FRAME_HEIGHT = "greatest(frame_height, y_max, 1)"
FEATURES = {
    "log_width": f"ln({_WIDTH} / {_FRAME_WIDTH})",
    "log_height": f"ln({_HEIGHT} / {_FRAME_HEIGHT})",
    "log_aspect": f"ln({_WIDTH} / {_HEIGHT})",
    "across": f"greatest(least((x_min + {_WIDTH} / 2) / {_FRAME_WIDTH}, 1D), 0D)",
    "down": f"greatest(least((y_min + {_HEIGHT} / 2) / {_FRAME_HEIGHT}, 1D), 0D)",
    **{channel: f"greatest(least({channel} / 255D, 1D), 0D)" for channel in CHANNELS},
}

_PRIOR_ROWS = 5
_MIN_VARIANCE = 1e-6
_MAX_SCORES_PER_BATCH = 1_000_000

# Per-row state carried between scoring passes: the best class so far, and the log scores of that
# class, of the row's own class and of all scored classes combined.
_LOG_ZERO = "double('-inf')"
_INITIAL_SCORES = {
    "predicted_class": "string(NULL)",
    "best": _LOG_ZERO,
    "own": _LOG_ZERO,
    "total": _LOG_ZERO,
}


def fit_class_model(detections: DataFrame) -> DataFrame:
    """Fit the model: ``members`` and feature ``means`` and ``variances`` per ``class_name``."""
    class_stats = materialize(
        aggregate_by(
            _extract_features(detections),
            ["class_name"],
            members="count(*)",
            means=f"array({', '.join(f'avg({name})' for name in FEATURES)})",
            variances=f"array({', '.join(f'var_pop({name})' for name in FEATURES)})",
        )
    )

    def weighted_mean_expr(expr: str) -> str:
        return f"sum(members * {expr}) / sum(members)"

    variance_exprs = (
        f"{weighted_mean_expr(f'(variances[{i}] + pow(means[{i}], 2))')} - pow({weighted_mean_expr(f'means[{i}]')}, 2)"
        for i in range(len(FEATURES))
    )
    global_variances = [
        f"{(value or 0) + _MIN_VARIANCE!r}D"
        for value in class_stats.selectExpr(*variance_exprs).first()
    ]
    shrinkage_expr = (
        f"(members * own + {_PRIOR_ROWS} * usual) / (members + {_PRIOR_ROWS})"
    )
    shrunk_variances = f"zip_with(variances, array({', '.join(global_variances)}), (own, usual) -> {shrinkage_expr})"
    return with_sql_columns(class_stats, variances=shrunk_variances)


def score_classes(
    detections: DataFrame, model: DataFrame, limit: int = MAX_CLASSES_PER_PASS
) -> DataFrame:
    """Predict each row's class and return the probability of its own class as ``plausibility``.

    A class unseen in training has plausibility 0, and an empty model predicts null. Ties go to the
    first class by name. ``limit`` does not affect the result.
    """
    scores = with_sql_columns(_extract_features(detections), **_INITIAL_SCORES)
    for pass_index, class_rows in enumerate(
        batched(model.orderBy("class_name").toLocalIterator(), limit)
    ):
        names, *class_stats = zip(*class_rows)
        shard = _ModelShard(pa.array(names, pa.string()), *map(np.array, class_stats))
        scores = (materialize(scores) if pass_index else scores).mapInArrow(
            shard.score, scores.schema.toNullable()
        )
    return scores.selectExpr(
        "detection_id",
        "class_name",
        "predicted_class",
        "nanvl(exp(best - total), 0D) AS predicted_probability",
        "nanvl(exp(own - total), 0D) AS plausibility",
    )


@dataclass(frozen=True)
class _ModelShard:
    """A subset of the model's classes that fits in memory."""

    names: pa.Array
    counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Update each row's running scores with this shard's classes."""
        chunk_size = max(1, _MAX_SCORES_PER_BATCH // len(self.names))
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            log_scores = self._log_odds(
                np.column_stack([chunk[name] for name in FEATURES])
            )
            best_score = log_scores.max(axis=1)
            label_index = (
                pc.index_in(chunk["class_name"], self.names).fill_null(-1).to_numpy()
            )
            is_better = best_score > chunk["best"].to_numpy()
            updated_columns = [
                pc.if_else(
                    is_better,
                    self.names.take(log_scores.argmax(axis=1)),
                    chunk["predicted_class"],
                ),
                np.maximum(best_score, chunk["best"]),
                np.where(
                    label_index < 0,
                    chunk["own"],
                    log_scores[np.arange(len(chunk)), label_index],
                ),
                np.logaddexp(
                    chunk["total"],
                    best_score
                    + np.log(np.exp(log_scores - best_score[:, None]).sum(axis=1)),
                ),
            ]
            yield pa.record_batch(
                [*chunk.columns[: -len(updated_columns)], *updated_columns],
                chunk.column_names,
            )

    def _log_odds(self, features: np.ndarray) -> np.ndarray:
        constant_term = (np.log(self.variances) + self.means**2 / self.variances).sum(
            axis=1
        )
        log_scores = np.einsum("rf,cf->rc", features, self.means / self.variances)
        log_scores -= np.einsum("rf,cf->rc", features**2, 0.5 / self.variances)
        return log_scores + np.log(self.counts) - constant_term / 2


def _extract_features(detections: DataFrame) -> DataFrame:
    feature_exprs = (f"{expr} AS {name}" for name, expr in FEATURES.items())
    return detections.selectExpr("detection_id", "class_name", *feature_exprs)
