"""A splittable reader for arbitrarily large CSV files with headers, using the ``csv_text`` grammar.

Files are scanned as lines, so every file is splittable. Whether a line ends inside a quoted field
depends on whether it starts inside one. The first pass summarizes this quote state in one row per
split, to find the splits that start inside a field. The second pass merges lines into records,
shuffling only those that cross a split boundary. Fields are parsed once, using each file's header.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

from sightlake.functions import csv_text
from sightlake.functions.expressions import with_sql_columns, quote_all, aggregate_by
from sightlake.runtime import (
    BROADCAST_BYTES,
    Materializer,
    broadcast_if_small,
    materialize,
)
from sightlake.sources import filesystem
from sightlake.sources.task_files import open_file

# Sort keys for lines: file, split, then read order within the split.
FILE_ORDER = ("_file", "_block", "_row")
# The subset of the sort keys that uniquely identifies a record.
ROW_KEYS = ("_file", "_row")

_SPLIT_KEYS = ["_file", "_block"]
_LINE_SCHEMA = "_file string, _block bigint, _row bigint, line string"
_OPENS, _STAYS = (
    csv_text.ends_inside_quotes("line", in_quotes) for in_quotes in (False, True)
)
_IS_BLANK = r"line IN ('', '\r')"
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
# Number of bits in one ``bitmap_construct_agg`` bitmap.
_CHUNK_ROWS = 32_768


@dataclass(frozen=True)
class CsvFiles:
    """Raw CSV records, including header rows, plus each file's parsed ``header`` and its row ID."""

    records: DataFrame
    headers: DataFrame
    few_headers: bool

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "CsvFiles":
        """Read the file at ``path``, or all files under it. The path must exist."""
        filesystem.require_exists(spark, path)
        # Both passes must see the same splits, even if executors are added or removed in between.
        spark.conf.set(
            _MIN_PARTITIONS_CONF,
            spark.conf.get(_MIN_PARTITIONS_CONF)
            or spark.sparkContext.defaultParallelism,
        )
        return cls.from_lines(
            with_split_metadata(_scan_text(spark, path)),
            _list_hidden_files(spark, path),
        )

    @classmethod
    def from_lines(
        cls, scan_df: DataFrame, hidden_paths: Sequence[str] = ()
    ) -> "CsvFiles":
        """Parse the output of ``with_split_metadata``, plus hidden files that Spark's readers skip."""
        lines = scan_df.withColumn("_row", monotonically_increasing_id()).select(
            *FILE_ORDER, "line"
        )
        if hidden_paths:
            lines = lines.union(
                _read_lines_on_executors(lines.sparkSession, hidden_paths)
            )
        splits = materialize(_summarize_splits(lines))
        header_bytes = (
            "coalesce(sum(octet_length(_file) + octet_length(first.line)), 0)"
        )
        has_multiline_records, has_multiline_header, header_bytes = splits.selectExpr(
            "any(opens)", "any(first.opens)", header_bytes
        ).first()
        if has_multiline_records:
            lines = _merge_multiline_records(lines, splits)
        records = lines.filter(f"NOT {_IS_BLANK}")
        header_candidates = (
            records
            if has_multiline_header
            else splits.filter("first IS NOT NULL").select("_file", "first.*")
        )
        headers = aggregate_by(
            header_candidates, ["_file"], first="min(struct(_block, _row, line))"
        ).selectExpr(
            "_file",
            "first._row AS header_row",
            f"{csv_text.split_fields(_strip_trailing_cr('first.line'))} AS header",
        )
        return cls(
            records,
            materialize(headers) if has_multiline_header else headers,
            header_bytes <= BROADCAST_BYTES,
        )

    def lacking(self, column_names: Sequence[str]) -> DataFrame:
        """Return the sorted ``missing`` column names for each ``_file`` that has a header."""
        missing_expr = f"array_except(array({quote_all(sorted(column_names))}), header)"
        return self.headers.selectExpr("_file", f"{missing_expr} AS missing")

    def columns(self, column_names: Sequence[str]) -> DataFrame:
        """Select the given columns as strings, plus ``FILE_ORDER``, from files that have them all.

        Names must match exactly. If a header has duplicate names, the first occurrence is used.
        Fields missing from a short record are null.
        """
        indices_expr = f"transform(array({quote_all(column_names)}), name -> int(array_position(header, name)) - 1)"
        layouts = (
            with_sql_columns(self.headers, places=indices_expr)
            .filter("array_min(places) >= 0")
            .drop("header")
        )
        layouts = broadcast(layouts) if self.few_headers else layouts
        data_df = self.records.join(layouts, "_file").filter("_row <> header_row")
        parsed_df = with_sql_columns(
            with_sql_columns(data_df, record=_strip_trailing_cr("line")),
            fields=csv_text.split_fields("record"),
        )
        field_exprs = (f"get(fields, places[{i}])" for i in range(len(column_names)))
        return parsed_df.selectExpr(*field_exprs, *FILE_ORDER).toDF(
            *column_names, *FILE_ORDER
        )


def with_split_metadata(scan_df: DataFrame) -> DataFrame:
    """Select the lines of a text scan or stream with their file path and split offset."""
    return scan_df.selectExpr(
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _block",
        "value AS line",
    )


def rows_at(df: DataFrame, keys_df: DataFrame, materializer: Materializer) -> DataFrame:
    """Filter the output of ``CsvFiles.columns`` to rows whose ``ROW_KEYS`` appear in ``keys_df``.

    The keys are encoded as bitmaps with one bit per line. Bitmaps for up to about 250 million lines
    can be broadcast, which avoids shuffling the rows. Larger inputs are joined by file and bucket.
    """
    bucket_expr = f"_row div {_CHUNK_ROWS}"
    bit_expr = f"int(_row % {_CHUNK_ROWS})"
    bitmaps = aggregate_by(
        keys_df.selectExpr(
            "_file AS _marked_file", f"{bucket_expr} AS _stretch", "_row"
        ),
        ["_marked_file", "_stretch"],
        _bits=f"substring(bitmap_construct_agg({bit_expr}), 1, int(max({bit_expr}) div 8) + 1)",
    )
    byte_expr = (
        f"int(conv(hex(substring(_bits, int({bit_expr} div 8) + 1, 1)), 16, 10))"
    )
    join_condition = f"_file = _marked_file AND {bucket_expr} = _stretch AND getbit({byte_expr}, {bit_expr} % 8) = 1"
    return df.join(
        broadcast_if_small(materializer(bitmaps)), expr(join_condition), "semi"
    )


def list_file_paths(spark: SparkSession, path: str) -> list[str]:
    """List the input files of ``CsvFiles.read``, including empty ones, in the ``_file`` path format."""
    visible_paths = (
        uri.replace(":///", ":/", 1) for uri in _scan_text(spark, path).inputFiles()
    )
    return [*visible_paths, *_list_hidden_files(spark, path)]


def _scan_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True)


def _list_hidden_files(spark: SparkSession, path: str) -> list[str]:
    """List CSV files whose names start with a dot or underscore, which Spark skips as metadata."""
    return filesystem.find_files(spark, path, "[._]*.[cC][sS][vV]")


def _read_lines_on_executors(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_file(path) as file:
                for numbered_lines in batched(enumerate(file), 10_000):
                    rows = [
                        {
                            "_file": path,
                            "_block": 0,
                            "_row": line_no,
                            "line": line.decode("utf-8-sig", "replace"),
                        }
                        for line_no, raw_line in numbered_lines
                        for line in [raw_line.removesuffix(b"\n")]
                    ]
                    yield pa.RecordBatch.from_pylist(rows)

    return spark.createDataFrame(pa.table({"path": paths})).mapInArrow(
        read_partition, _LINE_SCHEMA
    )


def _strip_trailing_cr(line_expr: str) -> str:
    return rf"IF(endswith({line_expr}, '\r'), left({line_expr}, length({line_expr}) - 1), {line_expr})"


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return each split's ``first`` non-blank line and its quote state transition.

    A line preserves the state, toggles it, or ``resets`` it to a fixed value. A split's final state
    is that of its last reset, or its initial state if there is none, with later toggles applied.
    """
    transitions = with_sql_columns(lines, opens=_OPENS, stays=_STAYS)
    splits = aggregate_by(
        transitions,
        _SPLIT_KEYS,
        first=f"min_by(struct(_block, _row, line, opens), IF({_IS_BLANK}, NULL, _row))",
        reset="max(IF(opens = stays, 2 * _row + int(opens), -1))",
        flips="collect_list(IF(opens AND NOT stays, 2 * _row, NULL))",
        opens="any(opens)",
    )
    change_expr = (
        "(greatest(reset, 0) + size(filter(flips, flip -> flip > reset))) % 2 = 1"
    )
    return splits.selectExpr(
        *_SPLIT_KEYS,
        "first",
        "opens",
        "reset >= 0 AS resets",
        f"{change_expr} AS change",
    )


def _merge_multiline_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Merge each multiline record into one row, keeping the position of its first line."""
    # Safe to collect: one small row per split, and the driver already holds a list of all splits.
    affected_splits = splits.join(
        splits.filter("opens").select("_file"), "_file", "semi"
    )
    summaries = sorted(
        affected_splits.select(*_SPLIT_KEYS, "resets", "change").collect()
    )
    continuation_splits = set()
    for file, file_splits in groupby(summaries, lambda split: split[0]):
        in_quotes = False
        for _, block, resets, change in file_splits:
            if in_quotes:
                continuation_splits.add((file, block))
            in_quotes = (in_quotes and not resets) != change
    broadcast_splits = lines.sparkSession.sparkContext.broadcast(continuation_splits)

    fragments = with_sql_columns(lines, opens=_OPENS, stays=_STAYS).mapInArrow(
        lambda batches: _merge_lines_within_splits(batches, broadcast_splits.value),
        f"{_LINE_SCHEMA}, begins boolean, ends boolean",
    )
    if not continuation_splits:
        return fragments.drop("begins", "ends")
    record_no_expr = "count_if(begins) OVER (PARTITION BY _file ORDER BY _block, _row)"
    cross_split_records = aggregate_by(
        with_sql_columns(
            fragments.filter("NOT (begins AND ends)"), number=record_no_expr
        ),
        ["_file", "number"],
        parts="sort_array(collect_list(struct(_block, _row, line)))",
    ).selectExpr(
        "_file", "parts[0]._block", "parts[0]._row", r"array_join(parts.line, '\n')"
    )
    return (
        fragments.filter("begins AND ends")
        .drop("begins", "ends")
        .union(cross_split_records)
    )


def _merge_lines_within_splits(
    batches: Iterator[pa.RecordBatch], continuation_splits: set[tuple[str, int]]
) -> Iterator[pa.RecordBatch]:
    for split_key, slices in groupby(
        _slice_batches_by_split(batches), lambda item: item[0]
    ):
        in_quotes = split_key in continuation_splits
        buffer = []
        for _, lines in slices:
            starts_in_quotes, in_quotes = _compute_quote_states(lines, in_quotes)
            lines = lines.append_column("begins", pa.array(~starts_in_quotes))
            # Buffer the lines of the last record, because it may continue in the next batch.
            if not starts_in_quotes.all():
                last_record_start = np.flatnonzero(~starts_in_quotes)[-1]
                yield from _assemble_records(
                    [*buffer, lines[:last_record_start]], ends=True
                )
                buffer, lines = [], lines[last_record_start:]
            buffer.append(lines)
        yield from _assemble_records(buffer, ends=not in_quotes)


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    for batch in batches:
        ends = np.union1d(
            *(pc.run_end_encode(batch[name]).run_ends for name in _SPLIT_KEYS)
        ).tolist()
        for start, end in zip([0, *ends], ends):
            yield tuple(batch[name][start].as_py() for name in _SPLIT_KEYS), batch[
                start:end
            ]


def _compute_quote_states(
    lines: pa.RecordBatch, in_quotes: bool
) -> tuple[np.ndarray, bool]:
    """Return whether each line starts inside a quoted field, and whether the last ends inside one."""
    opens, stays = (np.append(in_quotes, lines[name]) for name in ("opens", "stays"))
    toggle_parity = np.logical_xor.accumulate(opens & ~stays)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays, np.arange(len(opens)), 0)
    )
    quote_states = (opens ^ toggle_parity)[last_reset] ^ toggle_parity
    return quote_states[:-1], bool(quote_states[-1])


def _assemble_records(
    batches: list[pa.RecordBatch], ends: bool
) -> Iterator[pa.RecordBatch]:
    if len(lines := pa.concat_batches(batches)):
        record_starts = np.union1d(0, np.flatnonzero(lines["begins"]))
        grouped_lines = pa.ListArray.from_arrays(
            np.append(record_starts, len(lines)), lines["line"].cast("string")
        )
        records = lines.select([*FILE_ORDER, "begins"]).take(record_starts)
        records = records.add_column(
            len(FILE_ORDER), "line", pc.binary_join(grouped_lines, "\n")
        )
        yield records.append_column(
            "ends", pa.array((record_starts < record_starts[-1]) | ends)
        )
