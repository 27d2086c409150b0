"""Map RGB values to colour names in a small palette."""

from collections.abc import Mapping, Sequence

from sightlake.functions.expressions import quote_all

# RGB values by colour name. Ties resolve to the earlier entry.
PALETTE = {
    "black": (0, 0, 0),
    "white": (255, 255, 255),
    "gray": (128, 128, 128),
    "red": (255, 0, 0),
    "green": (0, 255, 0),
    "blue": (0, 0, 255),
    "yellow": (255, 255, 0),
    "orange": (255, 165, 0),
    "purple": (128, 0, 128),
    "brown": (150, 75, 0),
}
UNKNOWN_COLOR = "unknown"
CHANNELS = ("dom_r", "dom_g", "dom_b")


def is_valid_color(channels: Sequence[str]) -> str:
    """Check whether all three channels are in [0, 255]. Null and NaN evaluate to false."""
    in_range = " AND ".join(
        f"{channel} >= 0 AND {channel} <= 255" for channel in channels
    )
    return f"coalesce({in_range}, false)"


def nearest_color_name(
    channels: Sequence[str] = CHANNELS, palette: Mapping[str, Sequence[int]] = PALETTE
) -> str:
    """Return the name of the palette entry nearest to an integer RGB colour by Euclidean distance.

    The input colour's squared norm is constant across entries, so it is omitted. Each entry's index
    is encoded in its score, modulo the palette size, so a single ``least`` also breaks ties.
    """
    size, scores = len(palette), []
    for index, rgb in enumerate(palette.values()):
        constant_term = sum(value**2 for value in rgb) * size + index
        cross_terms = (
            f" - {2 * size * value}D * {c}" for value, c in zip(rgb, channels) if value
        )
        scores.append(f"{constant_term}D{''.join(cross_terms)}")
    return f"array({quote_all(palette)})[int(pmod(bigint(least({', '.join(scores)})), {size}))]"
