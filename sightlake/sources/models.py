"""Load detection models. A missing model fails fast, before any job writes output."""

import ast
from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from sightlake.schema import MIN_CONFIDENCE
from sightlake.sources import filesystem
from sightlake.vision.detectors import Detector, color_key_predictor
from sightlake.vision.network import load_network_predictor

# Every task holds the whole model in memory, so its size is checked before loading.
MAX_CLASSES = 100_000
MAX_NETWORK_BYTES = 1024**3


def load_detector(
    spark: SparkSession, path: str, min_confidence: float = MIN_CONFIDENCE
) -> Detector:
    """Load a detector from an ``.onnx`` file or a Parquet table of key colours, named by the path's stem."""
    filesystem.require_exists(spark, path, "model")
    if path.lower().endswith(".onnx"):
        detector = load_onnx_detector(spark, path, min_confidence)
    else:
        detector = build_color_key_detector(spark.read.parquet(path))
    return replace(detector, name=PurePosixPath(path).stem)


def build_color_key_detector(classes_df: DataFrame) -> Detector:
    """Build a colour-key detector from a table of ``class_id``, ``class_name`` and ``key_r/g/b``."""
    selected_df = classes_df.select("class_id", "class_name", "key_r", "key_g", "key_b")
    rows = selected_df.take(MAX_CLASSES + 1)
    if not 0 < len(rows) <= MAX_CLASSES:
        raise ValueError(f"A model needs between 1 and {MAX_CLASSES} classes")
    color_keys = {row.class_id: (row.key_r, row.key_g, row.key_b) for row in rows}
    class_names = {row.class_id: row.class_name for row in rows}
    return Detector(partial(color_key_predictor, color_keys), class_names)


def load_onnx_detector(
    spark: SparkSession,
    path: str,
    min_confidence: float = MIN_CONFIDENCE,
    max_overlap: float = 0.7,
    class_names: Mapping[int, str] | None = None,
    upscale: bool = True,
) -> Detector:
    """Load a trained ONNX model and broadcast it to the executors.

    Class names default to the ``names`` entry in the model's metadata. Images smaller than the
    model's input size are scaled up, or only padded if ``upscale`` is false.
    """
    if filesystem.size(spark, path) > MAX_NETWORK_BYTES:
        raise ValueError(
            f"{path} is too large to broadcast; open it in a Detector's load instead"
        )
    model_bytes = filesystem.read_bytes(spark, path)
    model_broadcast = spark.sparkContext.broadcast(model_bytes)
    num_threads = int(spark.conf.get("spark.task.cpus", "1"))
    return Detector(
        lambda: load_network_predictor(
            model_broadcast.value, min_confidence, max_overlap, upscale, num_threads
        ),
        _read_embedded_class_names(model_bytes) if class_names is None else class_names,
    )


def _read_embedded_class_names(model_bytes: bytes) -> dict[int, str]:
    import onnxruntime

    session = onnxruntime.InferenceSession(
        model_bytes, providers=["CPUExecutionProvider"]
    )
    return ast.literal_eval(
        session.get_modelmeta().custom_metadata_map.get("names", "{}")
    )
