from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import col

from sightlake.llm import bpe, queries
from sightlake.llm.pieces import vocabulary_path
from tests.llm.brute_force import tiktoken_encoding
from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df, prose, same_rows

RANKS_PATH = vocabulary_path(queries.RANK_FILE)
VOCABULARY = bpe.Vocabulary.read(RANKS_PATH)
REFERENCE_ENCODING = tiktoken_encoding(RANKS_PATH)

EDGE_CASE_TEXTS = [
    *("a" * length for length in (2, 3, 7, 254, 255, 256, 5_000)),
    " " * 700 + "x" + "\n" * 300 + "=" * 999,
    prose(1, 600).replace(" ", ""),
    "没有空格的很长的句子" * 40,
    "I'll say: DON'T, we've 1234567 ½ <|endoftext|>\x1c\x85 Привет, мир! नमस्ते",
]


def test_corpus_matches_tiktoken_and_round_trips(spark, corpus_dir, table):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in table("documents", "doc_id", "text")
        for ids in [REFERENCE_ENCODING.encode_ordinary(text)]
    ]
    assert same_rows(queries.bpe_round_trip(spark, corpus_dir).collect(), expected)


def test_encodes_edge_cases_ties_and_long_words_across_blocks(spark):
    rows = [*EDGE_CASE_ROWS, *enumerate(EDGE_CASE_TEXTS, 100)]
    encoded_df = bpe.encode(
        make_documents_df(spark, rows), VOCABULARY, block_bytes=1_000
    )
    decoded_df = encoded_df.withColumn("decoded", bpe.decode(col("ids"), VOCABULARY))
    expected = [
        (doc_id, REFERENCE_ENCODING.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert same_rows(decoded_df.collect(), expected)
    assert (
        "partitioning("
        not in decoded_df._jdf.queryExecution().executedPlan().toString()
    )
    assert len(encoded_df._jdf.queryExecution().executedPlan().toString()) < 100_000


def test_uncached_words_are_encoded_per_block(spark, monkeypatch):
    monkeypatch.setattr(bpe, "_COMMON_WORDS", 20)
    rows = [(seed, prose(seed, 80, vocabulary=200)) for seed in range(12)]
    actual = bpe.encode(
        make_documents_df(spark, rows), VOCABULARY, block_bytes=300
    ).collect()
    assert same_rows(
        actual,
        [(doc_id, REFERENCE_ENCODING.encode_ordinary(text)) for doc_id, text in rows],
    )


def test_word_cache_is_empty_when_arrow_cannot_read_filesystem(caplog):
    assert len(bpe._read_word_cache(["unheard-of://bucket/part-0.parquet"])) == 0
    assert "cannot read the common words" in caplog.text


def test_encodes_empty_input_and_null_text(spark, no_docs):
    byte_vocab = bpe.Vocabulary({bytes([byte]): byte for byte in range(256)})
    assert bpe.encode(no_docs, byte_vocab).collect() == []
    assert bpe.encode(make_documents_df(spark, [(1, None)]), byte_vocab).collect() == [
        (1, [])
    ]


def test_decode_preserves_partial_characters_and_replaces_unknown_ids(spark):
    byte_vocab = bpe.Vocabulary({bytes([byte]): byte for byte in range(256)})
    ids_df = spark.createDataFrame(
        [([0xC3],), ([65, 999, -1],), (None,)], "ids array<int>"
    )
    decoded = [
        row[0] for row in ids_df.select(bpe.decode(col("ids"), byte_vocab)).collect()
    ]
    assert decoded == [b"\xc3", "A\ufffd\ufffd".encode(), None]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary({b"a": 0})
