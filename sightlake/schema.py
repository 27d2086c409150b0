"""Schemas for detection records and related tables, plus shared job defaults."""

from collections.abc import Iterable, Mapping

MIN_CONFIDENCE = 0.35
FRAME_STEP = 5
FALLBACK_FPS = 30
WINDOW_SECONDS = 10

# Detection fields in storage order. Batch files have no header, so the order matters.
RECORD_TYPES = {
    "detection_id": "string",
    "source_type": "string",
    "source_id": "string",
    "frame_number": "int",
    "local_object_id": "int",
    "class_id": "bigint",
    "class_name": "string",
    "confidence": "double",
    "x_min": "int",
    "y_min": "int",
    "x_max": "int",
    "y_max": "int",
    "width": "int",
    "height": "int",
    "area_pixels": "int",
    "frame_width": "int",
    "frame_height": "int",
    "bbox_area_ratio": "double",
    "center_x": "double",
    "center_y": "double",
    "center_x_norm": "double",
    "center_y_norm": "double",
    "position_region": "string",
    "dominant_color_name": "string",
    "dom_r": "int",
    "dom_g": "int",
    "dom_b": "int",
    "timestamp_sec": "double",
    "fps": "double",
    "ingestion_date": "string",
    "has_backpack": "boolean",
    "has_cellphone": "boolean",
    "nearby_objects_count": "int",
}
STORED_TYPES = {**RECORD_TYPES, "batch_window_start": "int", "batch_window_end": "int"}

RECORD_COLUMNS = tuple(RECORD_TYPES)
STORED_COLUMNS = tuple(STORED_TYPES)
NUMERIC_COLUMNS = tuple(
    c for c, dtype in RECORD_TYPES.items() if dtype not in ("string", "boolean")
)
KEY_COLUMNS = ("detection_id", "source_type", "source_id", "class_name")
CORNER_COLUMNS = ("x_min", "y_min", "x_max", "y_max")
SOURCE_COLUMNS = ("source_type", "source_id")
WINDOW_COLUMNS = ("batch_window_start", "batch_window_end")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())


STORED_SCHEMA = to_ddl(STORED_TYPES)
CAMERA_SCHEMA = (
    "frame_id bigint, camera_index bigint, frame_number int, fps double, "
    "frame_width int, frame_height int, pixels binary"
)


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns; ``missing`` holds their sorted names."""

    def __init__(self, missing: Iterable[str]):
        self.missing = sorted(missing)
        super().__init__(f"Missing required columns: {', '.join(self.missing)}")


def require_columns(columns: Iterable[str], required: Iterable[str]) -> None:
    """Raise if any required column is missing. Unlike Spark, this check is case-sensitive."""
    missing = set(required).difference(columns)
    if missing:
        raise MissingColumnsError(missing)
