"""Synthetic test documents."""

import random

import pyarrow as pa

# Added to every test table to catch collisions with the operators' internal column names.
CONFLICTING_COLUMNS = (
    "row",
    "text_id",
    "text_hash",
    "hash",
    "count",
    "copy",
    "first",
    "words",
    "score",
    "a.b",
)


def prose(seed, length, vocabulary=2000):
    """Generate text from synthetic words. Texts with different seeds share no phrases."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "nu", "pe", "ra", "so", "ti", "vu", "ze"]
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(length))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "Word"),
    (
        5,
        "Ünïcode\u00a0spaces\u2003and 漢字, emoji 🙂, NUL \x00 and it's  two   spaces \n\n",
    ),
    (6, prose(6, 60)),
    (6, prose(6, 60)),
    (7, prose(7, 50)),
    (7, prose(70, 50)),
    (None, prose(8, 50)),
    (-(2**63), prose(9, 40_000)),
    (2**63 - 1, "12345 !!!"),
]


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame from (doc_id, text) pairs, adding CONFLICTING_COLUMNS."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns))


def same_rows(actual, expected):
    """Return whether two collections contain the same rows, including duplicates, in any order."""
    return sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )
