"""Index of a value among equal-width intervals.

Both the spatial grid and the equal-width bins split a range ``[lo, hi]`` into
``n`` intervals with edges ``edge(k) = lo + k * step`` (``step = (hi - lo) / n``)
and the last edge exactly ``hi``.  Intervals are right-closed:
``edge(k) < x <= edge(k + 1)``.

The index is computed in constant time per row: a guess from the division,
clamped to ``0 .. n - 1``, then corrected by one step against the edges as
they are actually computed, so floating-point rounding of ``(x - lo) / step``
never puts a value on the wrong side of an edge.  No range join and no
shuffle are needed.  The guess is staged in its own column so the optimizer
evaluates it once per row instead of inlining it into every comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def edge(k: Column | int, lo: Column, hi: Column, n: int) -> Column:
    """Edge ``k`` of ``n`` equal intervals over ``[lo, hi]``; edge ``n`` is ``hi``."""
    k = F.lit(k) if isinstance(k, int) else k
    step = (hi - lo) / F.lit(float(n))
    return F.when(k == F.lit(n), hi).otherwise(lo + k.cast("double") * step)


def _guess(x: Column, lo: Column, hi: Column, n: int) -> Column:
    step = (hi - lo) / F.lit(float(n))
    # Clamp the quotient before rounding so that far-away, infinite or NaN
    # values never overflow the integer index; they fail the range test anyway.
    quotient = F.least(F.greatest(F.try_divide(x - lo, step), F.lit(0.0)), F.lit(float(n)))
    return F.least(F.greatest(F.ceil(quotient).cast("int") - F.lit(1), F.lit(0)), F.lit(n - 1))


def _corrected(x: Column, g: Column, lo: Column, hi: Column, n: int, include_lo: bool) -> Column:
    step = (hi - lo) / F.lit(float(n))
    lower_edge = lo + g.cast("double") * step
    upper_edge = F.when(g == F.lit(n - 1), hi).otherwise(lo + (g + 1).cast("double") * step)
    index = (
        F.when((g > 0) & (x <= lower_edge), g - 1)
        .when((g < n - 1) & (x > upper_edge), g + 1)
        .otherwise(g)
    )
    inside = (x > lo) & (x <= hi)
    if include_lo:
        inside = inside | (x == lo)
        index = F.when(x == lo, F.lit(0)).otherwise(index)
    return F.when(x.isNotNull() & inside & (hi > lo), index)


def interval_index(x: Column, lo: Column, hi: Column, n: int, include_lo: bool = False) -> Column:
    """Zero-based interval of ``x`` among ``n`` right-closed intervals over ``[lo, hi]``.

    Null when ``x`` is null or outside ``(lo, hi]``; with ``include_lo`` the
    lowest value ``lo`` itself belongs to interval 0, as in equal-width binning.
    Prefer ``with_interval_index`` on wide plans: it stages the guess.
    """
    return _corrected(x, _guess(x, lo, hi, n), lo, hi, n, include_lo)


def with_interval_index(df: DataFrame, x: Column, lo: Column, hi: Column, n: int, out: str,
                        include_lo: bool = False) -> DataFrame:
    """Add ``out``, the interval index of ``x``, computing the guess once per row."""
    tmp = f"_{out}_guess"
    staged = df.withColumn(tmp, _guess(x, lo, hi, n))
    return staged.withColumn(out, _corrected(x, F.col(tmp), lo, hi, n, include_lo)).drop(tmp)
