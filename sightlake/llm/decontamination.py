"""Benchmark contamination detection using size-partitioned MinHash containment search.

A document contains an item if it has a given fraction of the item's distinct word shingles. The
Jaccard similarity of a short item and a long document is near zero, so fixed-length signatures
would miss it. Instead the items are partitioned by size. Each partition uses bottom-k MinHash
sketches with k greater than the number of shingles allowed to be missing, and a document's sketch
keeps its hashes up to the maximum hash of the partitions whose items it is large enough to contain.
A contained item therefore always shares a known minimum number of hashes with its document. Candidate
pairs are then verified against the exact shingles. Every step is a native Spark expression.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    floor,
    least,
    lit,
    log10,
    log2,
    lower,
    regexp_extract_all,
    row_number,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from sightlake.llm.expressions import let
from sightlake.llm.texts import TEXT_KEY, pack_rows_with_key, text_key, sanitized_text
from sightlake.runtime import Materializer, broadcast_if_small, scratch_tables, stored

# Sketch hashes beyond the number allowed to be missing, so one chance match does not create a candidate.
_EXTRA_SKETCH_HASHES = 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Return every ``doc_id`` and ``item_id`` pair where the document contains the benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. The result also includes the item's shingle
    count ``n_shingles``, the number found in the document ``n_shared``, and their ratio
    ``containment``, which is at least ``min_containment``. Words are lowercased runs of letters and
    digits. An item shorter than a shingle is matched as one phrase; null, empty and wordless texts
    match nothing. Duplicate rows count once, null ids are reported as null, texts may have any
    length, and other columns are ignored. The result is empty if either input is empty.
    """
    return _find_contained_items(docs, benchmark, shingle_words, min_containment).drop(
        *TEXT_KEY
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Drop rows whose text ``find_contamination`` flags, leaving the other rows unchanged."""
    contaminated_keys = _find_contained_items(
        docs, benchmark, shingle_words, min_containment
    ).select(*TEXT_KEY)
    return (
        pack_rows_with_key(docs)
        .join(broadcast_if_small(contaminated_keys), TEXT_KEY, "left_anti")
        .select("row.*")
    )


def _find_contained_items(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and containment must be in (0, 1]"
        )
    texts = docs.select("doc_id", *text_key(), "text")
    with scratch_tables(docs.sparkSession, "decontamination") as materialize:
        items = materialize(_build_item_shingles(benchmark, shingle_words, threshold))
        sketches = materialize(_build_item_sketches(items, materialize))
        # There is one partition per shingle width and power-of-two size class.
        partitions = (
            sketches.groupBy("width", "size_class")
            .agg(F.min("needed").alias("needed"), F.max("hash").alias("ceiling"))
            .collect()
        )
        candidates = materialize(_find_candidate_pairs(texts, sketches, partitions))
        widths = {partition.width for partition in partitions} or {shingle_words}
        return stored(
            _verify_candidates(texts, items, candidates, widths), "contamination"
        )


def _build_item_shingles(
    benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return one row per distinct shingle of each item, with the match count ``needed`` for containment."""
    items = (
        benchmark.select("item_id", _extract_words().alias("words"))
        .filter("size(words) > 0")
        .distinct()
    )
    width = least(size("words"), lit(shingle_words))
    shingles = array_distinct(
        _build_shingles(col("words"), width, shingle_words, _join_words)
    )
    num_shingles = size("shingles")
    return items.select(
        "item_id",
        xxhash64("item_id", "words").alias("item"),
        width.alias("width"),
        shingles.alias("shingles"),
    ).select(
        "item_id",
        "item",
        "width",
        num_shingles.alias("n_shingles"),
        ceil(log2(num_shingles)).alias("size_class"),
        ceil(num_shingles * lit(threshold).cast("decimal(16, 15)")).alias("needed"),
        explode_outer("shingles").alias("shingle"),
    )


def _build_item_sketches(items: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each item's bottom-k hashes and the minimum number a containing document must match.

    Shingles shared by many items, such as a boilerplate question prefix, are ranked last because they
    would pair all of those items with every document that contains the phrase.
    """
    max_missing = col("n_shingles") - col("needed")
    sketch_lengths = items.groupBy("size_class").agg(
        (F.max(max_missing) + _EXTRA_SKETCH_HASHES).alias("length")
    )
    frequencies = materialize(
        items.groupBy("shingle").agg(floor(log10(count("*"))).alias("commonness"))
    )
    rank = row_number().over(
        Window.partitionBy("item").orderBy("commonness", "hash", "shingle")
    )
    return (
        items.join(frequencies, "shingle")
        .withColumn("hash", xxhash64(split("shingle", " ")))
        .withColumn("place", rank)
        .join(broadcast(sketch_lengths), "size_class")
        .filter("place <= length")
        .withColumn("min_hits", least("length", "n_shingles") - max_missing)
        .select("width", "size_class", "needed", "item", "hash", "min_hits")
    )


def _find_candidate_pairs(
    texts: DataFrame, sketches: DataFrame, partitions: list[Row]
) -> DataFrame:
    """Return the (text, item) pairs whose sketches have at least ``min_hits`` hash matches."""

    def select_smallest_hashes(words: Column, width: int) -> Column:
        num_shingles = size(words) - width + 1
        cutoffs = [
            when(num_shingles >= p.needed, p.ceiling)
            for p in partitions
            if p.width == width
        ]
        hashes = _build_shingles(words, lit(width), width, xxhash64)
        cutoff = array_max(array(*cutoffs))
        return let(
            cutoff, lambda max_hash: F.filter(hashes, lambda value: value <= max_hash)
        )

    def build_sketch(words: Column) -> Column:
        hash_arrays = [
            select_smallest_hashes(words, width)
            for width in {p.width for p in partitions}
        ]
        return (
            reduce(concat, hash_arrays) if hash_arrays else array().cast("array<long>")
        )

    hashes = texts.select(
        *TEXT_KEY, explode(let(_extract_words(), build_sketch)).alias("hash")
    )
    index = broadcast_if_small(sketches.select("hash", "item", "min_hits"))
    hits = hashes.join(index, "hash").groupBy(*TEXT_KEY, "item", "min_hits").count()
    return hits.filter("count >= min_hits").select(*TEXT_KEY, "item")


def _verify_candidates(
    texts: DataFrame, items: DataFrame, candidates: DataFrame, widths: set[int]
) -> DataFrame:
    """Return the candidates whose exact containment meets the threshold."""

    def build_all_shingles(words: Column) -> Column:
        return concat(
            *(
                _build_shingles(words, lit(width), width, _join_words)
                for width in widths
            )
        )

    candidate_docs = texts.join(
        broadcast_if_small(candidates.select(*TEXT_KEY)), TEXT_KEY, "left_semi"
    )
    matched_shingles = (
        candidate_docs.select(
            "doc_id",
            *TEXT_KEY,
            explode(let(_extract_words(), build_all_shingles)).alias("shingle")
        )
        .join(broadcast_if_small(items.select("shingle")), "shingle", "left_semi")
        .distinct()
    )
    # One item may match many texts and skew the join. If the items are too large to broadcast,
    # adaptive query execution can split the skewed partition because both sides are materialized.
    return (
        candidates.join(broadcast_if_small(items), "item")
        .join(matched_shingles, [*TEXT_KEY, "shingle"])
        .groupBy(*TEXT_KEY, "doc_id", "item_id", "item", "needed", "n_shingles")
        .agg(count("*").alias("n_shared"))
        .filter("n_shared >= needed")
        .withColumn("containment", col("n_shared") / col("n_shingles"))
        .drop("item", "needed")
    )


def _extract_words() -> Column:
    return regexp_extract_all(lower(sanitized_text()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _build_shingles(
    words: Column, width: Column, max_width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` words. ``combine`` must skip null arguments."""

    def build_shingle(_: Column, start: Column) -> Column:
        return combine(
            *(
                when(width > offset, words[start + offset])
                for offset in range(max_width)
            )
        )

    return transform(F.slice(words, width, size(words)), build_shingle)
