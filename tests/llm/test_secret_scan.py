"""All credentials in this file are fake test values."""

import base64
import bz2
import gzip
import lzma
import re
import zlib
from hashlib import sha256
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from sightlake.llm import queries, secret_scan
from sightlake.llm.layers import Layer
from sightlake.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df, same_rows

SECRET = "password=hunter22"
# The repetitive prefix prevents compressors from storing the secret verbatim.
PADDED_SECRET = ("password hunter " * 9 + SECRET).encode()
URL = "example.org/v1/"
ACCESS_KEY = "AKIA" + "Q7" * 8
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *(
        "token",
        "API_KEY",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        "abcde",
        "0123456789ab",
        "AKIA",
        "ABCDEFGH",
    ),
    *(
        " ",
        "\n",
        "🙂",
        "%25",
        "%3D",
        "%C3",
        "\\u0041",
        "\\ud800",
        "&#0;",
        "\u200b",
        "H4sI",
        "eJw",
    ),
]


def reference_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def encode_base64(data):
    return base64.b64encode(data).decode()


def test_corpus_matches_reference_patterns(spark, corpus_dir, table):
    expected = []
    for doc_id, text in table("documents", "doc_id", "text"):
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == rule[0] for span in spans) for rule in REFERENCE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert same_rows(queries.secret_spans(spark, corpus_dir).collect(), expected)


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_decoding_preserves_plaintext_findings(text):
    findings = find_secrets(text)
    assert [
        finding[:3] for finding in findings if not finding.encodings
    ] == reference_spans(text)
    assert all(0 <= finding.start < finding.end <= len(text) for finding in findings)


@pytest.mark.parametrize(
    "hidden, value_at, encodings",
    [
        ("password%3Dhunter22", 11, ["url"]),
        ("password%25253Dhunter22", 15, ["url", "url", "url"]),
        ("\\u0070assword&#61;hunter2\\x32", 18, ["unicode"]),
        ("ｐass\u200bword＝hunter22", 10, ["unicode"]),
        (encode_base64(SECRET.encode()), 12, ["base64"]),
        (f"{URL}{encode_base64(SECRET.encode())}", 27, ["base64"]),
        (
            encode_base64(encode_base64(quote(SECRET).encode()).encode()),
            18,
            ["base64", "base64", "url"],
        ),
        (
            "".join(f"%{byte:02X}" for byte in encode_base64(SECRET.encode()).encode()),
            36,
            ["url", "base64"],
        ),
        (quote_plus("password = hunter22"), 13, ["url"]),
        (encode_base64(SECRET.encode("utf-16-le")), 24, ["base64", "utf-16"]),
        (
            encode_base64(
                gzip.compress(PADDED_SECRET[:-9]) + gzip.compress(PADDED_SECRET[-9:])
            ),
            0,
            ["base64", "gzip"],
        ),
        (
            encode_base64(
                zstandard.compress(PADDED_SECRET[:-9])
                + zstandard.compress(PADDED_SECRET[-9:])
            ),
            0,
            ["base64", "zstd"],
        ),
        (
            encode_base64(bz2.compress(PADDED_SECRET) + b"trailing junk"),
            0,
            ["base64", "bzip2"],
        ),
        (encode_base64(gzip.compress(PADDED_SECRET)), 0, ["base64", "gzip"]),
        (
            encode_base64(bz2.compress(zlib.compress(PADDED_SECRET))),
            0,
            ["base64", "bzip2", "zlib"],
        ),
        (encode_base64(lzma.compress(PADDED_SECRET)), 0, ["base64", "xz"]),
        (encode_base64(zstandard.compress(PADDED_SECRET)), 0, ["base64", "zstd"]),
    ],
)
def test_encoded_secret_maps_to_source_offsets(hidden, value_at, encodings):
    prefix = "é🙂 first line\nsee: "
    findings = find_secrets(f"{prefix}{hidden} end")
    start = len(prefix) + (len(URL) if hidden.startswith(URL) else 0)
    assert findings == [
        ("assign", start, len(prefix + hidden), len(prefix) + value_at, encodings)
    ]


def test_span_covers_only_secret_in_long_base64():
    (finding,) = find_secrets(
        encode_base64(f"{'.' * 30}{ACCESS_KEY}{'.' * 31}".encode())
    )
    assert finding == ("access", 40, 67, 40, ["base64"])


@given(st.binary(max_size=150) | st.text(max_size=50).map(str.encode), st.booleans())
def test_span_covers_only_secret_in_binary_or_wrapped_base64(prefix, wrapped):
    data = prefix + f" {ACCESS_KEY} é".encode() + b"\xff" * 60
    text = (
        base64.encodebytes(data).decode().replace("\n", "\r\n")
        if wrapped
        else encode_base64(data)
    )
    char_offsets = [i for i, character in enumerate(text) if not character.isspace()]
    first_bit = 8 * (len(prefix) + 1)
    last_bit = first_bit + 8 * len(ACCESS_KEY) - 1
    spans = [finding[:3] for finding in find_secrets(text)]
    assert (
        "access",
        char_offsets[first_bit // 6],
        char_offsets[last_bit // 6] + 1,
    ) in spans


def test_secrets_in_same_encoded_text_are_reported_separately():
    findings = find_secrets(encode_base64(f"für {SECRET}, für {SECRET}!".encode()))
    assert [finding[:3] for finding in findings] == [
        ("assign", 6, 30),
        ("assign", 38, 62),
    ]


def test_detects_secret_in_big_endian_utf16():
    (finding,) = find_secrets("token=abcdef".encode("utf-16-be").decode())
    assert finding == ("assign", 1, 24, 13, ["utf-16"])


def test_cyclic_decoding_terminates(monkeypatch):
    def swap_case(layer, budget):
        yield Layer(
            layer.text.swapcase(), "swap", layer, lambda start, end: (start, end)
        )

    monkeypatch.setattr(secret_scan, "inner_layers", swap_case)
    assert find_secrets(ACCESS_KEY.lower()) == [("access", 0, 20, 0, ["swap"])]


def test_reports_decompression_bomb(monkeypatch):
    monkeypatch.setattr(secret_scan, "_UNFOLD_BASE", 1_000)
    bomb = encode_base64(gzip.compress(b" " * 1_000_000))
    assert find_secrets(f"a {bomb}") == [("opaque", 2, 2 + len(bomb), 2, ["base64"])]


def test_redacts_secrets_and_preserves_edge_case_rows(spark, no_docs):
    long_text = "filler " * 200_000
    secret_rows = [
        (20, f'a token = "{"ab" * 20}" b {encode_base64(SECRET.encode())}'),
        (21, long_text + ACCESS_KEY),
    ]
    docs_df = make_documents_df(spark, [*EDGE_CASE_ROWS, *secret_rows])
    redacted_df = redact_secrets(docs_df, "#")
    assert redacted_df.columns == docs_df.columns
    expected = [
        *EDGE_CASE_ROWS,
        (20, f'a token = "#" b {encode_base64(b"password=")}#'),
        (21, long_text + "#"),
    ]
    assert same_rows(redacted_df.select("doc_id", "text").collect(), expected)
    assert scan_secrets(scan_secrets(redacted_df)).filter(
        "size(secrets) = 0"
    ).count() == len(expected)
    assert scan_secrets(no_docs).collect() == []
