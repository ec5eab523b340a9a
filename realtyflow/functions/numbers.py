"""Number parsing and NaN handling.

Agency exports write prices with a decimal comma (``452600,37``).  The repair
replaces every comma with a point and reads the result as a number.  Spark's
own cast accepts more than a written number (``Infinity``, a ``d`` suffix), so
the number is first extracted by an anchored pattern of a plain decimal with
an optional exponent; anything else extracts as empty text and becomes null
instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whole text must be a plain decimal number (optional sign, digits with at
# most one point, optional exponent) or the word NaN, with only white space
# around it.  The number itself is captured for the cast.
_NUMBER_TEXT = (
    r"^[ \t\n\r\f]*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)[ \t\n\r\f]*$"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_comma_number(text: str | Column, dtype: str = "double") -> Column:
    """Parse decimal-comma text into a ``double`` or ``float``; bad text gives null.

    ``' 7,5 '`` -> 7.5, ``'1,5e3'`` -> 1500.0, ``'NaN'`` -> NaN.  Text with two
    points after the repair (``'452.600,37'``), inner spaces, words or empty
    text gives null.  A float is the double result rounded to the nearest float.
    """
    if dtype not in ("double", "float"):
        raise ValueError(f"dtype must be 'double' or 'float', not {dtype!r}")
    number = decimal_point_number(F.translate(_col(text), ",", "."))
    return number.cast("float") if dtype == "float" else number


def decimal_point_number(text: str | Column) -> Column:
    """Parse decimal-point text into a ``double``; bad text gives null."""
    # One anchored match per value: text that is not a number yields an empty
    # capture, which casts to null.
    return F.regexp_extract(_col(text), _NUMBER_TEXT, 1).try_cast("double")


def finite_or_null(c: str | Column) -> Column:
    """The value, or null when it is NaN.  Statistics skip nulls but not NaN."""
    c = _col(c)
    return F.when(~F.isnan(c), c)
