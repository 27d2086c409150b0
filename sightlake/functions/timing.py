"""Expressions for media time, tumbling windows and run timestamps.

Media time is the offset in seconds from the start of a source, so it is not comparable across sources.
"""

from sightlake.functions.numbers import INT_MAX, INT_MIN, is_finite
from sightlake.schema import FALLBACK_FPS, WINDOW_SECONDS


def frame_rate(source_type: str = "source_type", fps: str = "fps") -> str:
    """Return 0 for images, otherwise ``fps``, or ``FALLBACK_FPS`` if it is null, zero or non-finite."""
    return f"""CASE
        WHEN {source_type} = 'image' THEN 0D
        WHEN {fps} <> 0 AND {is_finite(fps)} THEN {fps}
        ELSE {FALLBACK_FPS}D
    END"""


def is_sampled(step: int, frame_number: str = "frame_number") -> str:
    """Check whether a frame is selected when sampling every ``step`` frames, starting at frame 0."""
    if step < 1:
        raise ValueError("The frame step must be at least 1")
    return f"({frame_number} % {step} = 0)"


def window_start(
    source_type: str = "source_type",
    seconds: str = "timestamp_sec",
    length: int = WINDOW_SECONDS,
) -> str:
    """Return the start of the tumbling window containing a media time.

    Images, and times whose window bounds would overflow a 32-bit integer, use the window starting at 0.
    """
    lower_bound = -(-INT_MIN // length) * length
    upper_bound = INT_MAX // length * length
    return f"""IF(
        {source_type} = 'image' OR NOT ({seconds} >= {lower_bound} AND {seconds} < {upper_bound}),
        0,
        int(floor({seconds}) - pmod(floor({seconds}), {length}))
    )"""


def format_timestamp(timestamp: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``.

    Casting to string preserves a ``TIMESTAMP_NTZ`` value, whereas ``date_format`` would shift one
    that falls in a daylight-saving gap in the session time zone.
    """
    return f"substring_index(string({timestamp}), '.', 1)"
