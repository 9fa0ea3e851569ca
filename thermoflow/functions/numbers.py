"""Reading measure fields as numbers without failing on bad text.

A measure is a decimal number with optional sign, fraction and exponent, with
surrounding white space allowed; NaN, Infinity and inf (any case, optionally
signed) are the special values.  Anything else, including text Java would
accept such as hexadecimal floats, reads as NULL.
"""

from pyspark.sql import Column, functions as F

# Decimal numbers and the special values Spark's cast reads; '+NaN'/'-NaN' are handled apart.
_NUMBER = r"(?i)^\s*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|[+-]?inf(inity)?|nan)\s*\z"
_SIGNED_NAN = r"(?i)^\s*[+-]nan\s*\z"
# Doubles whose truncation fits a signed 64-bit integer: [-2^63, 2^63).
_LONG_MIN = -9.223372036854775808e18
_LONG_END = 9.223372036854775808e18


def parse_measure(text: Column) -> Column:
    """DOUBLE value of `text`, NULL when it is not a number."""
    return (F.when(text.rlike(_NUMBER), text.try_cast("double"))
             .when(text.rlike(_SIGNED_NAN), F.lit(float("nan"))))


def truncate_toward_zero(value: Column) -> Column:
    """BIGINT of a double truncated toward zero; NULL for NaN, infinities and out-of-range values."""
    fits = ~F.isnan(value) & (value >= F.lit(_LONG_MIN)) & (value < F.lit(_LONG_END))
    return F.when(fits, value.cast("long"))


def truncate_runtime(text: Column) -> Column:
    """BIGINT of `text` read as a measure and truncated toward zero."""
    return truncate_toward_zero(parse_measure(text))
