"""ONNX inference for single-stage object detection networks.

The input is one RGB image normalised to 0..1, with shape ``[1, 3, height, width]``. The output is
``[1, 4 + classes, candidates]``: each candidate's centre, width and height in input pixels, followed
by one score per class. This is the usual export layout for anchor-free detectors.
"""

from collections.abc import Iterator

import numpy as np

from sightlake.vision.boxes import find_suppressors
from sightlake.vision.detectors import Predictor, RawBox

# The size used for dynamic input dimensions, and the conventional grey for letterbox padding.
DEFAULT_INPUT_SIZE = 640
PADDING_VALUE = 114


def load_network_predictor(
    weights: bytes,
    min_confidence: float,
    iou_threshold: float,
    allow_upscale: bool,
    num_threads: int,
) -> Predictor:
    """Load an ONNX model and return a predictor that applies per-class non-maximum suppression."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = num_threads
    preferred_providers = ("CUDAExecutionProvider", "CPUExecutionProvider")
    providers = [
        name
        for name in preferred_providers
        if name in onnxruntime.get_available_providers()
    ]
    session = onnxruntime.InferenceSession(weights, options, providers)
    model_input = session.get_inputs()[0]
    input_shape = [
        dim if isinstance(dim, int) else DEFAULT_INPUT_SIZE
        for dim in model_input.shape[2:]
    ]

    def predict(image: np.ndarray) -> Iterator[RawBox]:
        canvas, scale, padding = letterbox(image, *input_shape, allow_upscale)
        batch = canvas.transpose(2, 0, 1)[None, ::-1] / np.float32(255)
        candidates = session.run(None, {model_input.name: np.ascontiguousarray(batch)})[
            0
        ][0].T

        candidates = candidates[candidates[:, 4:].max(axis=1) >= min_confidence]
        classes = candidates[:, 4:].argmax(axis=1)
        scores = candidates[:, 4:].max(axis=1)
        centers = candidates[:, :2] - padding
        half_sizes = candidates[:, 2:4] / 2
        corners = np.hstack(
            [(centers - half_sizes) / scale, (centers + half_sizes) / scale]
        )
        order = np.lexsort((-scores, classes))
        for index in order[
            find_suppressors(classes[order], corners[order], iou_threshold) < 0
        ]:
            yield int(classes[index]), float(scores[index]), *corners[index].tolist()

    return predict


def letterbox(
    image: np.ndarray, height: int, width: int, allow_upscale: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Resize and centre an image on a padded canvas. Return it with the (x, y) scale and padding."""
    original_size = np.array(image.shape[1::-1])
    scale = min(*((width, height) / original_size), np.inf if allow_upscale else 1)
    new_size = np.maximum(np.rint(original_size * scale).astype(int), 1)
    left, top = padding = ((width, height) - new_size) // 2
    resized = _resample_linear(
        _resample_linear(image, new_size[1]).swapaxes(0, 1), new_size[0]
    ).swapaxes(0, 1)
    canvas = np.full((height, width, 3), PADDING_VALUE, np.float32)
    canvas[top : top + new_size[1], left : left + new_size[0]] = resized
    return canvas, new_size / original_size, padding


def _resample_linear(image: np.ndarray, size: int) -> np.ndarray:
    """Resize the first axis to ``size`` using linear interpolation."""
    positions = ((np.arange(size) + 0.5) * len(image) / size - 0.5).clip(
        0, len(image) - 1
    )
    lower = np.floor(positions).astype(int)
    upper = np.ceil(positions).astype(int)
    weight = (positions - lower).astype(np.float32)[:, None, None]
    return image[lower] * (1 - weight) + image[upper] * weight
