"""IDs, file names and labels derived from a detection's fields."""

from collections.abc import Iterable

from sightlake.functions.numbers import round_binary

ID_LENGTH = 32

# A label's offset above its box and its minimum distance from the top of the frame, in pixels.
LABEL_Y_OFFSET = 8
LABEL_TOP_MARGIN = 20


def strip_trailing_slashes(path: str) -> str:
    """Remove trailing slashes from a path."""
    return f"trim(TRAILING '/' FROM {path})"


def base_name(path: str) -> str:
    """Return the last non-empty path component, or an empty string if there is none."""
    return f"substring_index({strip_trailing_slashes(path)}, '/', -1)"


def percent_decode(text: str) -> str:
    """Decode a percent-encoded path without converting plus signs to spaces."""
    return f"try_url_decode(replace({text}, '+', '%2B'))"


def has_extension(file_name: str, extensions: Iterable[str]) -> str:
    """Check whether a file name ends in a dot followed by one of ``extensions``, ignoring case."""
    return rf"({file_name} RLIKE r'(?i)\.(?:{'|'.join(extensions)})\z')"


def detection_id(
    source_id: str = "source_id",
    frame_number: str = "frame_number",
    local_object_id: str = "local_object_id",
    class_id: str = "class_id",
) -> str:
    """Return a deterministic detection ID, stable across reruns, or null if any input is null."""
    parts = ", '|', ".join(
        f"string({part})"
        for part in (source_id, frame_number, local_object_id, class_id)
    )
    return f"left(sha2(concat({parts}), 256), {ID_LENGTH})"


def batch_name(
    source_type: str = "source_type",
    source_id: str = "source_id",
    window_start: str = "batch_window_start",
    window_end: str = "batch_window_end",
) -> str:
    """Return the CSV batch file name for a source and window."""
    sanitized_source = rf"translate({source_id}, '/\\ ', '___')"
    parts = f"'batch', {source_type}, {sanitized_source}, string({window_start}), string({window_end})"
    return f"concat(concat_ws('_', {parts}), '.csv')"


def output_name(source_type: str = "source_type", source_id: str = "source_id") -> str:
    """Return the file name of a source's annotated output. Images keep their original name."""
    stem = rf"regexp_replace({source_id}, r'\.[^.]*\z', '')"
    return f"IF({source_type} = 'image', {source_id}, concat('annotated_', {stem}, '.mp4'))"


def label_text(class_name: str = "class_name", confidence: str = "confidence") -> str:
    """Format a box's label as its class name and stored confidence, rounded to two decimals."""
    return (
        f"concat({class_name}, format_string(' %.2f', {round_binary(confidence, 2)}))"
    )


def label_baseline(y_min: str = "y_min") -> str:
    """Return the y coordinate of a box label's text baseline, in pixels."""
    return f"greatest({y_min} - {LABEL_Y_OFFSET}, {LABEL_TOP_MARGIN})"
