"""The detector interface and a simple colour-key predictor."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np

# (class id, confidence, left, top, right, bottom), with coordinates in pixels.
RawBox = tuple[int, float, float, float, float, float]
Predictor = Callable[[np.ndarray], Iterable[RawBox]]
BatchPredictor = Callable[[list[np.ndarray]], Iterable[Iterable[RawBox]]]


@dataclass(frozen=True)
class Detector:
    """A serialisable detection model that runs on the executors.

    ``load`` is called once per task and returns a predictor that maps an image to its boxes.
    If ``batch_size`` is set, the predictor takes a list of up to that many images and returns
    the boxes for each. Put large weights in a broadcast variable or a shared file that ``load``
    reads. ``name`` identifies the model in run reports.
    """

    load: Callable[[], Predictor | BatchPredictor]
    class_names: Mapping[int, str]
    batch_size: int | None = None
    name: str = "unnamed"


def color_key_predictor(keys: Mapping[int, tuple[int, int, int]]) -> Predictor:
    """Build a predictor that detects objects by colour. ``keys`` maps class ids to RGB colours.

    Each class's box encloses all pixels that exactly match its colour. The confidence is the
    fraction of the box covered by those pixels.
    """
    classes_by_code: dict[int, list[int]] = {}
    for class_id, (red, green, blue) in keys.items():
        if all(0 <= value <= 255 for value in (red, green, blue)):
            classes_by_code.setdefault(red << 16 | green << 8 | blue, []).append(
                class_id
            )
    is_key_color = np.zeros(1 << 24, bool)
    is_key_color[list(classes_by_code)] = True

    def predict(image: np.ndarray) -> Iterator[RawBox]:
        blue, green, red = image.astype(np.int32).transpose(2, 0, 1)
        codes = red << 16 | green << 8 | blue
        for code in np.unique(codes[is_key_color[codes]]).tolist():
            rows, columns = np.nonzero(codes == code)
            left = int(columns.min())
            right = int(columns.max()) + 1
            top, bottom = int(rows[0]), int(rows[-1]) + 1
            fill_ratio = len(rows) / ((right - left) * (bottom - top))
            for class_id in classes_by_code[code]:
                yield class_id, fill_ratio, left, top, right, bottom

    return predict
