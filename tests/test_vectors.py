"""Sparse-vector algebra on map columns, against hand-worked values."""

import math

import pytest
from pyspark.sql import functions as F

from sparsvm.functions import vectors as V

A = {2: 0.0, 4: 0.5, 20: 1.2}
B = {0: 0.1, 2: 1.2, 4: 0.5}
E = {}


def one(spark, expr, f=None, g=None, d=None):
    df = spark.createDataFrame([(f, g, d)], "f map<int,double>, g map<int,double>, d array<double>")
    return df.select(expr.alias("r")).collect()[0].r


def test_size_and_keys(spark):
    assert one(spark, V.size(F.col("f")), f=E) == 0
    assert one(spark, V.size(F.col("f")), f=A) == 3
    assert one(spark, F.map_keys("f"), f=E) == []


def test_scalar_ops(spark):
    assert one(spark, V.add_scalar(F.col("f"), 1.3), f=E) == {}
    assert one(spark, V.add_scalar(F.col("f"), 3.2), f=A) == pytest.approx({2: 3.2, 4: 3.7, 20: 4.4})
    assert one(spark, V.subtract_scalar(F.col("f"), 3.2), f=A) == pytest.approx({2: -3.2, 4: -2.7, 20: -2.0})
    assert one(spark, V.scale(F.col("f"), 3.2), f=A) == pytest.approx({2: 0.0, 4: 1.6, 20: 3.84})
    assert one(spark, V.divide_scalar(F.col("f"), 2.0), f=A) == pytest.approx({2: 0.0, 4: 0.25, 20: 0.6})
    by_zero = one(spark, V.divide_scalar(F.col("f"), 0.0), f=A)
    assert math.isnan(by_zero[2]) and by_zero[4] == math.inf and by_zero[20] == math.inf


def test_vector_ops(spark):
    assert one(spark, V.add(F.col("f"), F.col("g")), f=A, g=A) == pytest.approx({2: 0.0, 4: 1.0, 20: 2.4})
    assert one(spark, V.add(F.col("f"), F.col("g")), f=A, g={0: 1.0, 10: 0.1}) == pytest.approx(
        {0: 1.0, 2: 0.0, 4: 0.5, 10: 0.1, 20: 1.2})
    assert one(spark, V.subtract(F.col("f"), F.col("g")), f=A, g=A) == {2: 0.0, 4: 0.0, 20: 0.0}
    q = one(spark, V.divide(F.col("f"), F.col("g")), f=A, g=B)
    assert q[2] == 0.0 and q[4] == 1.0 and q[20] == math.inf and set(q) == {2, 4, 20}
