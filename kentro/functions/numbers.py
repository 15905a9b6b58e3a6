"""Number parsing and formatting for point and model files."""

from __future__ import annotations

import re
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when

INTEGER = r"[+-]?[0-9]+"

# The double formats accepted by the JVM. Control characters around a number are ignored.
_DECIMAL = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_HEXADECIMAL = r"0[xX](?:[0-9a-fA-F]++\.?[0-9a-fA-F]*+|\.[0-9a-fA-F]++)[pP][+-]?[0-9]++"
NUMBER = rf"[+-]?(?:(?:{_DECIMAL}|{_HEXADECIMAL})[dDfF]?|NaN|Infinity)"
NUMBER_TOKEN = rf"[\x00-\x1f]*+{NUMBER}[\x00-\x1f]*+"
# Fast path for the common decimal format, which matches three times as fast.
PLAIN_NUMBER = r"-?\d++\.?\d*+"
_SINGLE_NUMBER = rf"[\x00-\x20]*+({NUMBER})[\x00-\x20]*+"

# Magnitudes in this range are written without an exponent.
_PLAIN_RANGE = (1e-3, 1e7)


def to_number(text: Column) -> Column:
    """Parse `text` as a double, or null if invalid. A bare cast would accept `inf` and `nan`."""
    return when(text.rlike(rf"\A{_SINGLE_NUMBER}\z"), text.try_cast("double"))


def parse_number(text: str) -> float:
    """Parse a Python string like `to_number`, but raise `ValueError` if it is invalid."""
    match = re.fullmatch(_SINGLE_NUMBER, text)
    if not match:
        raise ValueError(f"not a number: {text!r}")
    literal = match[1].rstrip("dDfF")
    try:
        return float.fromhex(literal) if "x" in literal.lower() else float(literal)
    except OverflowError:
        return float("-inf" if literal.startswith("-") else "inf")


def format_number(value: float) -> str:
    """Format a finite double with the fewest digits that round-trip: `-61.0`, `0.25`, `1.0E7`."""
    if value == 0 or _PLAIN_RANGE[0] <= abs(value) < _PLAIN_RANGE[1]:
        return repr(value)
    decimal_value = Decimal(repr(value))
    digits = "".join(map(str, decimal_value.as_tuple().digits)).rstrip("0")
    return f"{'-' if value < 0 else ''}{digits[0]}.{digits[1:] or '0'}E{decimal_value.adjusted()}"


def format_number_column(value: Column) -> Column:
    """Apply `format_number` to a column. Before Java 19, a cast can produce redundant digits."""

    @arrow_udf("string")
    def shortest_digits(values: pa.Array) -> pa.Array:
        return pa.array(map(format_number, values.to_pylist()), pa.string())

    return shortest_digits(value)
