import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.orc
import pytest
import regex
from hypothesis import example, given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sightlake.llm import queries
from sightlake.llm.pieces import (
    SPLIT_PATTERN,
    dictionary_encode_pieces,
    vocabulary_path,
)
from sightlake.llm.token_shards import (
    read_shard_manifest,
    read_token_shards,
    write_token_shards,
)
from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df, same_rows

TOKENIZER_PATH = vocabulary_path(queries.TOKENIZER_FILE)


def reference_token_ids(texts, path=TOKENIZER_PATH):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


@example([["  ", "9"], [""]])
@given(
    st.lists(
        st.lists(st.text(" \n\t\x1c\x85\xa0\u2003\u3000'stlA9é漢.!"), min_size=1),
        min_size=1,
    )
)
def test_dictionary_encoding_preserves_pretokenization(columns):
    pieces, encoded_columns = dictionary_encode_pieces(
        pa.array(["skipped", *texts])[1:] for texts in columns
    )
    assert len(set(pieces)) == len(pieces)
    for texts, encoded_column in zip(columns, encoded_columns):
        for text, piece_indices in zip(texts, encoded_column.to_pylist(), strict=True):
            words = [
                word
                for i in piece_indices
                for word in regex.findall(SPLIT_PATTERN, pieces[i].as_py())
            ]
            assert words == regex.findall(SPLIT_PATTERN, text)


def test_corpus_reads_back_as_contiguous_stream_in_id_order(spark, corpus_dir, table):
    doc_ids, texts = zip(*sorted(table("documents", "doc_id", "text")))
    token_ids = reference_token_ids(texts)
    checksums = [zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in token_ids]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert same_rows(queries.orc_token_shards(spark, corpus_dir).collect(), expected)


@pytest.mark.parametrize(
    "path",
    [TOKENIZER_PATH, vocabulary_path("word_bpe_49k.json")],
    ids=["bytes", "words"],
)
def test_writes_all_edge_case_rows(spark, tmp_path, path):
    rows = [*EDGE_CASE_ROWS, (20, "a <|endoftext|> b")]
    write_token_shards(
        make_documents_df(spark, rows), str(tmp_path), path, 2, docs_per_shard=2
    )
    actual = sorted(
        read_token_shards(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    doc_ids, texts = zip(*rows)
    assert same_rows(
        [(row.doc_id, row.ids) for row in actual],
        zip(doc_ids, reference_token_ids(texts, path)),
    )
    assert [row.doc_id for row in actual] == [None, *sorted(filter(None, doc_ids))]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_empty_input_writes_empty_dataset(spark, no_docs, tmp_path):
    write_token_shards(no_docs, str(tmp_path), TOKENIZER_PATH, 2)
    assert read_token_shards(spark, str(tmp_path)).isEmpty()


def test_point_lookup_skips_stripes_and_row_groups(spark, tmp_path):
    docs_df = spark.range(30_000).selectExpr(
        "2 * id AS doc_id", "sha2(string(id), 256) AS text"
    )
    write_token_shards(
        docs_df, str(tmp_path), TOKENIZER_PATH, 2, stripe_bytes=64 * 1024
    )
    files = [pyarrow.orc.ORCFile(path) for path in (tmp_path / "tokens").glob("*.orc")]
    assert all(file.nstripes > 1 and file.row_index_stride == 1000 for file in files)
    assert read_shard_manifest(spark, str(tmp_path)).count() == len(files)

    def count_matched_and_scanned_rows(doc_id):
        lookup_df = spark.read.orc(str(tmp_path / "tokens")).filter(
            f"doc_id = {doc_id}"
        )
        n_matched = len(lookup_df.collect())
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return n_matched, scan.metrics().apply("numOutputRows").value()

    n_matched, n_scanned = count_matched_and_scanned_rows(4_100)
    assert n_matched == 1 and n_scanned <= 1000
    # An odd ID is absent but within its row group's min/max range, so only the Bloom filter can rule it out.
    assert count_matched_and_scanned_rows(4_101) == (0, 0)
    lookup_df = read_token_shards(spark, str(tmp_path)).filter("doc_id = 8")
    assert (
        "EqualTo(doc_id,8)" in lookup_df._jdf.queryExecution().executedPlan().toString()
    )
