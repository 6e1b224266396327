"""Exact arithmetic on integers."""


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Divide and round to two decimal places, half away from zero. Return null if the denominator is zero.

    Decimal arithmetic avoids floating-point error, which can round 100 * 23 / 160 to 14.37 instead of 14.38.
    """
    quotient = f"try_divide(CAST({numerator} AS DECIMAL(20, 0)), CAST({denominator} AS DECIMAL(20, 0)))"
    return f"CAST(round({quotient}, 2) AS DECIMAL(12, 2))"


def percentage(part: str, total: str) -> str:
    """Return `part` as a percentage of `total`, rounded to two decimal places."""
    return rounded_ratio(f"100 * ({part})", total)


def floor_div(value: str, divisor: int) -> str:
    """Divide integers, rounding towards negative infinity. SQL's `div` truncates towards zero instead."""
    return f"((({value}) - pmod({value}, {divisor})) div {divisor})"
