"""Prefilter a large table to reduce the shuffle when joining it to a small set of ids.

The ids are hashed into a fixed-size bitmap, a Bloom filter with one hash function. It has at most
2**21 words regardless of the number of ids, so it is always safe to broadcast. A row whose bit is
unset cannot match. The remaining rows go through the exact join, so false positives only cost time.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from sightlake.functions.expressions import with_sql_columns, aggregate_by

# With more ids than this, over a fifth of all bits are set and the filter is not worth its cost.
MAX_FILTER_IDS = 30_000_000
_CSV_BYTES_PER_ID = 200

_WORD = f"shiftrightunsigned(xxhash64(detection_id), {64 - 21})"
_BIT_MASK = "shiftleft(1L, int(xxhash64(detection_id) & 63))"


def should_prefilter(csv_bytes: int, table_bytes: int) -> bool:
    """Return whether prefiltering a table by the ids in CSV files is worthwhile, given their sizes."""
    return csv_bytes < min(table_bytes, MAX_FILTER_IDS * _CSV_BYTES_PER_ID)


def filter_possible_matches(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return all rows whose ``detection_id`` is in ``ids_df``, plus any false positives."""
    probed_df = with_sql_columns(df, _word=_WORD).join(_build_bitmap(ids_df), "_word")
    return probed_df.filter(f"(_bits & {_BIT_MASK}) <> 0").drop("_word", "_bits")


def filter_definite_misses(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return exactly the rows that ``filter_possible_matches`` excludes."""
    probed_df = with_sql_columns(df, _word=_WORD).join(
        _build_bitmap(ids_df), "_word", "left"
    )
    return probed_df.filter(f"(coalesce(_bits, 0) & {_BIT_MASK}) = 0").drop(
        "_word", "_bits"
    )


def prefilter_by_ids(df: DataFrame, ids_df: DataFrame, id_count: int) -> DataFrame:
    """Apply ``filter_possible_matches``, or return ``df`` as is if ``id_count`` exceeds ``MAX_FILTER_IDS``."""
    return filter_possible_matches(df, ids_df) if id_count <= MAX_FILTER_IDS else df


def _build_bitmap(ids_df: DataFrame) -> DataFrame:
    return broadcast(
        aggregate_by(
            with_sql_columns(ids_df, _word=_WORD),
            ["_word"],
            _bits=f"bit_or({_BIT_MASK})",
        )
    )
