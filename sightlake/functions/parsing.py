"""Parse staging strings into typed values. Each value is parsed independently."""

from itertools import product

from sightlake.functions.expressions import quote_all
from sightlake.functions.numbers import INT_MAX, INT_MIN

# Strings treated as null in CSV input. Matches the pandas defaults.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Strings parsed as true (case-insensitive).
TRUE_VALUES = ("true", "1", "yes", "si", "sí")

# The cast validates numeric syntax, but also accepts NaN and Java literals such as 1d and 0x1p3.
# A character allowlist rejects those, which is far cheaper than matching the full grammar.
_NUMERIC_PATTERN = (
    r"\A(?:[0123456789.eE+\- \t\n\x0B\f\r]+|\s*[+-]?(?i:inf|infinity)\s*)\z"
)


def is_missing(text: str) -> str:
    """Check whether a string is null or a null marker."""
    return f"({text} IS NULL OR {text} IN ({quote_all(NULL_MARKERS)}))"


def parse_string(text: str) -> str:
    """Convert null markers to null and leave other strings unchanged."""
    return f"IF({text} IN ({quote_all(NULL_MARKERS)}), NULL, {text})"


def parse_double(text: str) -> str:
    """Parse a string as a double, accepting infinities. Return null for non-numeric input."""
    return f"IF({text} RLIKE r'{_NUMERIC_PATTERN}', try_cast({text} AS double), NULL)"


def int_or_zero(number: str) -> str:
    """Truncate a number toward zero. Return 0 if it is null or overflows a 32-bit integer."""
    return (
        f"IF({number} > {INT_MIN - 1} AND {number} < {INT_MAX + 1}, int({number}), 0)"
    )


def double_or_zero(number: str) -> str:
    """Replace null and NaN with 0."""
    return f"coalesce(nanvl({number}, 0D), 0D)"


def parse_boolean(text: str) -> str:
    """Return true if the untrimmed string is in ``TRUE_VALUES``, ignoring case, and false otherwise.

    A lookup against all case variants is cheaper than lowercasing every value.
    """
    case_variants = {
        "".join(chars)
        for value in TRUE_VALUES
        for chars in product(*zip(value, value.upper()))
    }
    return f"coalesce({text} IN ({quote_all(sorted(case_variants))}), false)"
