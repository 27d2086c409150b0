"""Queries that run each operator on a full table in a data directory, reducing large outputs to digests.

Where a result can be computed by brute force in plain SQL, a DuckDB reference query is defined alongside.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    array_sort,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from sightlake.llm import (
    bpe,
    decontamination,
    hamming_search,
    language,
    licenses,
    quality,
    repeated_phrases,
    secret_scan,
    simhash,
    token_shards,
)
from sightlake.llm.pieces import vocabulary_path
from sightlake.runtime import new_scratch_path
from sightlake.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
EOS_TOKEN_ID = 2
MIN_QUALITY_SCORE = 0.7


def orc_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token shards and read back each document's offset, length and checksum."""
    shard_dir = new_scratch_path(spark, "token-shards")
    docs = read_table(spark, data_dir, "documents")
    token_shards.write_token_shards(
        docs, shard_dir, vocabulary_path(TOKENIZER_FILE), EOS_TOKEN_ID
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return token_shards.read_token_shards(spark, shard_dir).mapInArrow(
        _replace_ids_with_checksums, schema
    )


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected license families, or ``none``, and its notice spans."""
    docs = read_table(spark, data_dir, "documents")
    scanned = licenses.scan_licenses(docs, licenses.train_license_model(docs))
    families = array_join(array_sort(array_distinct("licenses.family")), ",")
    return scanned.select(
        "doc_id",
        when(size("licenses") > 0, families)
        .otherwise(licenses.NO_LICENSE)
        .alias("license"),
        size("licenses").cast("long").alias("n_notices"),
        array_min("licenses.probability").alias("probability"),
        array_min("licenses.similarity").alias("similarity"),
        _format_spans(col("licenses"), "family").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated quality score, using a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(
        docs, quality.train_quality_model(docs, read_training_labels(spark, data_dir))
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plaintext secret counts and digest, plus the spans of all its secrets."""
    scanned = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    plaintext_secrets = F.filter(
        "secrets", lambda secret: size(secret["encodings"]) == 0
    )

    def count_secrets(kind: str) -> Column:
        return size(
            F.filter(plaintext_secrets, lambda secret: secret["kind"] == kind)
        ).cast("long")

    return scanned.select(
        "doc_id",
        *(count_secrets(kind).alias(f"n_{kind}") for kind in secret_scan.SECRET_KINDS),
        sha2(_format_spans(plaintext_secrets, "kind"), 256).alias("base_sha256"),
        _format_spans(col("secrets"), "kind").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train_language_model(docs.filter(~_is_held_out()))
    return language.identify_language(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("nearest_language").alias("lang_pred"),
        col("similarity").alias("score"),
        (col("language") == language.UNDETERMINED).alias("rejected"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), windows AS (
    SELECT *, IF(place + 34 <= n_words, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT doc_id, place, word, count(passage) OVER (PARTITION BY passage) AS copies FROM windows
), judged AS (
    SELECT *, max(copies) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 1 AS removed
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all copies of duplicated 35-word passages and summarize each document's remaining text."""
    deduped = repeated_phrases.remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group (Hamming distance up to 3)."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), 3, 3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


HAMMING_NEIGHBORS_SQL = """
WITH codes AS (
    SELECT vec_id, (len(embedding) + 7) // 8 AS width,
        [i FOR i IN range(1, len(embedding) + 1) IF embedding[i] > 0 AND NOT isnan(embedding[i])] AS ones
    FROM embeddings
    WHERE len(embedding) > 0
), compared AS (
    SELECT asked.vec_id AS query_id, other.vec_id AS neighbor_id,
        len(asked.ones) + len(other.ones) - 2 * len(list_intersect(asked.ones, other.ones)) AS distance
    FROM codes AS asked JOIN codes AS other USING (width)
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id))::INT AS rank,
    neighbor_id, distance
FROM compared
QUALIFY rank <= 10
"""


def hamming_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 100th embedding by Hamming distance on sign bits."""
    codes = read_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"),
        hamming_search.binary_quantize(col("embedding")).alias("code"),
    )
    return hamming_search.find_nearest_neighbors(
        codes.filter("id % 100 = 0"), codes, k=10
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; the decoded digest should match that of the original text."""
    vocabulary = bpe.Vocabulary.read(vocabulary_path(RANK_FILE))
    rank_to_bytes = {
        rank: rank.to_bytes(4, "little") for rank in vocabulary.ranks.values()
    }
    return bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(bpe.concat_token_bytes(col("ids"), rank_to_bytes), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decode(col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH items AS (
    SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM benchmark
), wanted AS (
    SELECT item_id, hash(words) AS wording, least(len(words), 5) AS width,
        list_distinct([words[i - width + 1:i] FOR i IN range(width, len(words) + 1)]) AS shingles
    FROM items
    WHERE len(words) > 0
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM documents)
), phrases AS (
    SELECT doc_id, list(word) OVER ahead AS phrase, unnest((SELECT list(DISTINCT width) FROM wanted)) AS width
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
)
SELECT doc_id, item_id, n_shingles, count(DISTINCT shingle) AS n_shared, n_shared / n_shingles AS containment
FROM (SELECT item_id, wording, len(shingles)::INT AS n_shingles, unnest(shingles) AS shingle FROM wanted)
JOIN (SELECT doc_id, phrase[:width] AS shingle FROM phrases) USING (shingle)
GROUP BY doc_id, item_id, wording, n_shingles
HAVING 5 * n_shared >= 4 * n_shingles
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing at least 80% of a benchmark item's 5-word shingles, with that item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the 25% held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _format_spans(spans: Column, label: str) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span[label], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _replace_ids_with_checksums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace ``ids`` with a CRC-32 of its values serialized as little-endian 32-bit integers."""
    for batch in filter(len, batches):
        ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
        checksums = [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(batch["ids"].offsets.to_numpy())
        ]
        yield batch.drop_columns("ids").append_column("ids_crc32", pa.array(checksums))
