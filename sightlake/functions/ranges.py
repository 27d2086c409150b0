"""Keys that rewrite the inequality ``a < b`` as an equality, for equi-joins and grouping.

For integers with ``a < b <= a + reach``, the arrays ``marks_above(a)`` and ``marks_up_to(b)`` have
exactly one element in common: the number in ``(a, b]`` with the most trailing zero bits. For
``a >= b`` they are disjoint, so equal values never match. These are the update and query paths of a
Fenwick tree, and each has at most ``log2(reach) + 2`` elements.
"""


def marks_above(value: str, reach: int) -> str:
    """Return the join keys that match ``value`` to larger values (the Fenwick update path)."""
    keys = ", ".join(
        f"(bigint({value}) | {mask}) + 1" for mask in _low_bit_masks(reach)
    )
    return f"filter(array_distinct(array({keys})), mark -> mark - {value} <= {reach})"


def marks_up_to(value: str, reach: int) -> str:
    """Return the join keys that match ``value`` to smaller values (the Fenwick query path)."""
    keys = ", ".join(f"bigint({value}) & {~mask}" for mask in _low_bit_masks(reach))
    return f"filter(array_distinct(array({keys})), mark -> {value} - mark < {reach})"


def _low_bit_masks(reach: int) -> list[int]:
    return [(1 << bits) - 1 for bits in range((reach - 1).bit_length() + 1)]
