"""Secret detection and redaction, including in nested URL, Unicode, base64 and compressed encodings.

The scan is a breadth-first search starting from the raw text. Each layer is scanned, and any
decodable content is queued as a new layer until no new layers remain. Documents are independent,
so the scan runs in a single pass without a shuffle.
"""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from sightlake.llm.layers import Layer, inner_layers
from sightlake.llm.ragged import merge_spans
from sightlake.llm.texts import sanitized_text

# Secret kind -> (regex, capture group containing the value, minimum value length).
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
SECRET_KINDS = tuple(_PATTERNS)
OPAQUE = "opaque"

_FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long, value_start: long, encodings: array<string>>>"
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
        "encodings": pa.list_(pa.string()),
    }
)
# Decoded size limit per text, in characters: a fixed base plus a multiple of the input length.
_UNFOLD_BASE, _UNFOLD_FACTOR = 2**24, 16


class Finding(NamedTuple):
    """A match spanning code points ``start`` to ``end``, with ``encodings`` listed outermost first.

    The secret value spans ``value_start`` to ``end``. In an assignment, the key name precedes it.
    """

    kind: str
    start: int
    end: int
    value_start: int
    encodings: list[str]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` array column containing the ``find_secrets`` results for each row.

    Null or empty text has no findings, and there is no length limit. Rows are scanned independently
    regardless of id. An existing ``secrets`` column is overwritten.
    """

    @arrow_udf(_FINDINGS_SCHEMA)
    def find_secrets_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(text.as_py()) for text in texts],
            pa.list_(_FINDING_ARROW_TYPE),
        )

    return docs.withColumn("secrets", find_secrets_udf(sanitized_text()))


def redact_secrets(docs: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Replace each secret value in ``text`` with ``placeholder``, preserving all rows and columns.

    Overlapping values share one placeholder. Other text is unchanged, and null text stays null.
    """

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact_text(text.as_py(), placeholder) for text in texts], pa.string()
        )

    return docs.withColumn("text", coalesce(redact_udf(sanitized_text()), "text"))


def find_secrets(text: str) -> list[Finding]:
    """Return the findings in a text, sorted by start offset and then by kind.

    Plaintext findings have no encodings. For encoded findings, offsets refer to the encoded
    characters in the original text. Data that exceeds the decoded size limit, such as a
    decompression bomb, is reported as ``opaque`` rather than skipped.
    """
    matches: dict[tuple[str, int, int], tuple[int, Layer]] = {}
    queue, seen = deque([Layer(text)]), set()
    remaining_chars = _UNFOLD_BASE + _UNFOLD_FACTOR * len(text)
    while queue:
        layer = queue.popleft()
        for kind, start, value_start, end in _find_plaintext_secrets(layer.text):
            matches.setdefault(
                (kind, *layer.origin(start, end)),
                (layer.origin(value_start, end)[0], layer),
            )
        for decoded in inner_layers(layer, remaining_chars):
            source_span = decoded.origin(0, len(decoded.text))
            if (source_span, decoded.text) in seen:
                continue
            if len(decoded.text) > remaining_chars:
                matches.setdefault((OPAQUE, *source_span), (source_span[0], layer))
            else:
                remaining_chars -= len(decoded.text)
                seen.add((source_span, decoded.text))
                queue.append(decoded)
    kind_order = (*SECRET_KINDS, OPAQUE)
    findings = [
        Finding(*key, value_offset, layer.encodings())
        for key, (value_offset, layer) in matches.items()
    ]
    return sorted(
        findings,
        key=lambda finding: (
            finding.start,
            kind_order.index(finding.kind),
            finding.end,
        ),
    )


def _find_plaintext_secrets(text: str) -> Iterator[tuple[str, int, int, int]]:
    for kind, (pattern, value_group, min_length) in _PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[value_group]) >= min_length:
                yield kind, match.start(), *match.span(value_group)


def _redact_text(text: str, placeholder: str) -> str | None:
    """Return the redacted text, or None if there are no findings.

    Returning None avoids serializing unchanged text back to the JVM.
    """
    spans = merge_spans(
        (finding.value_start, finding.end) for finding in find_secrets(text)
    )
    if not spans:
        return None
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return placeholder.join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
