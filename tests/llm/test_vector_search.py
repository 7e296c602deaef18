"""Exact search against sorting all inner products."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from keelson.llm import vector_search
from keelson.session import work_dir

VECTORS = "id long, embedding array<float>, vec_id string"


def rows_of(df):
    values = df.select("id", vector_search.quantized(F.col("embedding")).alias("v"), "vec_id")
    return values.select("id", vector_search.sparse(F.col("v")).alias("s"), "v", "vec_id").select(
        "id", "s.*", "vec_id").where("v is not null")


@pytest.mark.parametrize("row_terms, query_terms", [(1 << 20, 1 << 22), (50, 20)])
def test_hits_equal_sorted_products(spark, monkeypatch, row_terms, query_terms):
    """Also with many small blocks, with ties, repeated rows, nulls and vectors of other lengths."""
    work_dir(spark)
    monkeypatch.setattr(vector_search, "ROW_BLOCK_TERMS", row_terms)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK_TERMS", query_terms)
    draw = random.Random(3)
    vectors = {n: [draw.choice([0.0, 0.0, 0.25, -0.5, 1.0]) for _ in range(6)] for n in range(90)}
    vectors[90], vectors[91] = [], [1.0] * 9
    broken = [(92, None), (93, [1.0, None]), (94, [float("nan")]), (95, [float("inf")]), (None, [1.0])]
    table = spark.createDataFrame([(n, v, "x") for n, v in [*vectors.items(), *broken, (7, vectors[7])]],
                                  VECTORS)
    rows = rows_of(table)
    found = vector_search.top_k(rows.where("id % 10 = 0"), rows, 4)
    expected = []
    for query in range(0, 91, 10):
        hits = sorted((-int(sum(1024 * a * 1024 * b for a, b in zip(vectors[query], v))), n)
                      for n, v in vectors.items() if n != query)
        expected += [(query, rank, n, -score) for rank, (score, n) in enumerate(hits[:4], 1)]
    assert sorted(map(tuple, found.collect())) == expected


def test_components_are_rounded_down(spark):
    row = spark.sql("select array(-0.0001D, 0.0009D, 0.5D) as v").select(vector_search.quantized(F.col("v")))
    assert row.first()[0] == [-1, 0, 512]


def test_no_vectors_and_fewer_than_asked_for(spark):
    work_dir(spark)
    rows = rows_of(spark.createDataFrame([(0, [1.0], "x"), (1, [2.0], "x")], VECTORS))
    assert [tuple(r) for r in vector_search.top_k(rows.where("id = 0"), rows).collect()] == [
        (0, 1, 1, 2 * 1024 * 1024)]
    assert vector_search.top_k(rows.where("id > 5"), rows.where("id > 5")).count() == 0
