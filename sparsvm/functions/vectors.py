"""Sparse-vector algebra on map<int,double> columns and dense array<double> columns.

Sparse vectors keep every stored key, stored zeros included. Division follows IEEE
arithmetic (x / 0 is +-Infinity or NaN) without depending on the session's ANSI mode:
a zero divisor is replaced by its reciprocal power(0, -1) = +Infinity and multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _lit(c) -> Column:
    return c if isinstance(c, Column) else F.lit(float(c))


def ieee_reciprocal(c: Column) -> Column:
    """1 / c with +Infinity for c = 0 and no ANSI error."""
    return F.when(c == 0, F.pow(c, -1.0)).otherwise(F.lit(1.0) / c)


def ieee_divide(a: Column, b: Column) -> Column:
    """a / b with IEEE results for b = 0: +-Infinity, or NaN for 0 / 0."""
    return F.when(b == 0, a * F.pow(b, -1.0)).otherwise(a / b)


def size(f: Column) -> Column:
    """Number of stored entries, stored zeros included."""
    return F.size(f)


def add_scalar(f: Column, c) -> Column:
    """c added to every stored entry; absent keys stay absent."""
    c = _lit(c)
    return F.transform_values(f, lambda k, v: v + c)


def subtract_scalar(f: Column, c) -> Column:
    """c subtracted from every stored entry, as v + (-c)."""
    c = _lit(c)
    return F.transform_values(f, lambda k, v: v + (-c))


def scale(f: Column, c) -> Column:
    """Every stored entry times c; all keys survive c = 0."""
    c = _lit(c)
    return F.transform_values(f, lambda k, v: v * c)


def divide_scalar(f: Column, c) -> Column:
    """Every stored entry times the reciprocal 1 / c (IEEE for c = 0)."""
    r = ieee_reciprocal(_lit(c))
    return F.transform_values(f, lambda k, v: v * r)


def add(f: Column, g: Column) -> Column:
    """Sum over the union of keys; a missing side counts 0 and cancelled keys stay."""
    return F.map_zip_with(f, g, lambda k, a, b: F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0)))


def subtract(f: Column, g: Column) -> Column:
    """Difference over the union of keys; a missing side counts 0."""
    return F.map_zip_with(f, g, lambda k, a, b: F.coalesce(a, F.lit(0.0)) - F.coalesce(b, F.lit(0.0)))


def divide(f: Column, g: Column) -> Column:
    """Element-wise f / g over the keys of f; a key missing from g divides by 0.0."""
    return F.transform_values(
        f, lambda k, v: ieee_divide(v, F.coalesce(F.element_at(g, k), F.lit(0.0)))
    )
