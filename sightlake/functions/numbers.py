"""Rounding and division with deterministic results regardless of partitioning."""

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def is_finite(value: str) -> str:
    """Check that a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return f"(abs({value}) < double('Infinity'))"


def fits_int(value: str) -> str:
    """Check whether a number is within the 32-bit integer range."""
    return f"({value} >= {INT_MIN} AND {value} <= {INT_MAX})"


def safe_divide(dividend: str, divisor: str) -> str:
    """Return the quotient as a double, or 0 when the divisor is not positive."""
    return f"IF({divisor} > 0, {dividend} / ({divisor}), 0D)"


def round_binary(column: str, places: int) -> str:
    """Round a double's exact binary value to ``places`` decimals, ties to even, as Python does.

    Spark's ``bround`` uses the decimal representation instead, so it treats 0.615 as a tie although
    the double is slightly smaller. This function scales the value first. If the result is a tie,
    the sign of the multiplication error determines the rounding direction. The error term is exact
    because the value's leading 24 bits and its remainder can each be scaled losslessly (Dekker, 1971).
    """
    if not 0 <= places <= 10:
        raise ValueError("The error term is exact only for 0 to 10 decimal places")
    scale = f"1e{places}"
    scaled = f"({column} * {scale})"
    error = f"(float({column}) * {scale} - {scaled}) + ({column} - float({column})) * {scale}"
    tie_correction = (
        f"IF(abs({scaled} - rint({scaled})) = 0.5D, signum({error}) * 0.5D, 0D)"
    )
    return f"IF(abs({scaled}) < {2**53}D, rint({scaled} + {tie_correction}) / {scale}, {column})"


def rounded_mean(total: str, count: str) -> str:
    """Divide an exact total by a count, rounding half away from zero to two decimals.

    Integer division keeps the third decimal exact, whereas a double or decimal quotient would be
    rounded twice.
    """
    thousandths = f"abs({total}) div (nullif({count}, 0) * 0.001)"
    return f"(signum({total}) * (({thousandths} + 5) div 10) / 100D + 0D)"
