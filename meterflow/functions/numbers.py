"""Reading numbers out of text fields.

Measurements travel as text and may be empty, ``N/A``, ``NaN``, ``-`` or junk.
A field counts as a number only when the whole text is a finite decimal:
an optional sign, digits with an optional fraction, and an optional exponent.
Spark's own string-to-double cast is too lenient for this (it trims blanks and
accepts ``NaN``, ``Infinity`` and suffixes such as ``1.5d``).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Both end at the very end of the text; "$" would also match before a final line break.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?(?![\s\S])"
INTEGER_PATTERN = r"^[+-]?[0-9]+(?![\s\S])"


def to_number(text: Column) -> Column:
    """The text as a finite double, or null when it is not a decimal number."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def is_number(text: Column) -> Column:
    """True when the text reads fully as a finite decimal; false for null text."""
    return F.coalesce(to_number(text).isNotNull(), F.lit(False))


def to_long(text: Column) -> Column:
    """The text as a 64-bit integer, or null when it is not one."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))
