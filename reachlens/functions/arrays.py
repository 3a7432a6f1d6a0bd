"""Array column helpers that behave the same whether ANSI mode is on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_length(c: Column | str) -> Column:
    """Number of elements, repeats and null elements included; 0 for a null array.

    ``size(NULL)`` is null in ANSI mode and -1 otherwise, so nulls are mapped
    explicitly.
    """
    c = _col(c)
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c)).cast("int")


def array_first(c: Column | str) -> Column:
    """Element at index 0, or null for a null or empty array (never an error)."""
    return F.get(_col(c), 0)


def distinct_non_null(c: Column | str) -> Column:
    """The array's distinct non-null elements in code-point order."""
    return F.array_sort(F.array_distinct(F.filter(_col(c), lambda x: x.isNotNull())))


def ordered_pairs(c: Column | str) -> Column:
    """All pairs (a, b) with a < b of the distinct non-null elements of one array.

    The pairs are built inside the row, so the work is bounded by the square of
    that row's array length, never by the size of any group of rows.
    """
    arr = distinct_non_null(c)
    return F.flatten(
        F.transform(
            arr,
            lambda a, i: F.transform(
                F.slice(arr, i + 2, F.greatest(F.size(arr) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("a"), b.alias("b")),
            ),
        )
    )
