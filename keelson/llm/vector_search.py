"""Exact search for the rows with the highest inner products, over sparse vectors.

A block of rows is indexed by term: the postings of a term list the rows that have it, with their
weights.  A query adds its weight times each posting's to a dense array of scores, term after term,
so every row of the block gets its exact score.  The best ones are cut out of the array by partition
selection, and the best of all blocks are merged.  Every query block meets every block of rows in a
task of its own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import ship_package

#: Terms of all vectors in a block of rows and in a block of queries, which bound a task's memory.
ROW_BLOCK_TERMS = 1 << 20
QUERY_BLOCK_TERMS = 1 << 22

#: Share of a block's rows from which a term's postings are laid out over all rows.
DENSE_SHARE = 0.25

HITS = "query_id long, vec_id long, score long"


def quantized(vector: Column, scale: int = 1024) -> Column:
    """An array of numbers as whole numbers: each is scaled and rounded down.

    Null if the array is null or has a component that is null, infinite or not a number.
    """
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    values = F.transform(vector, lambda x: x.cast("double"))
    return F.when(F.forall(values, usable),
                  F.transform(values, lambda x: F.floor(x * scale).cast("long")))


def sparse(values: Column) -> Column:
    """An array of whole numbers as ``terms`` and ``weights``: the places and values that are not 0."""
    terms = F.filter(F.transform(values, lambda x, n: F.when(x != 0, n)), lambda n: n.isNotNull())
    return F.struct(terms.alias("terms"), F.filter(values, lambda x: x != 0).alias("weights"))


class Postings:
    """The rows of a block by term; ``rows`` has the columns ``terms`` and ``weights``."""

    def __init__(self, rows: pa.Table):
        lengths, terms, weights = _flat(rows)
        self.size = len(rows)
        order = np.argsort(terms, kind="stable")
        owner = np.repeat(np.arange(self.size), lengths)[order]
        distinct, starts = np.unique(terms[order], return_index=True)
        ends = [*starts[1:].tolist(), len(terms)]
        self.of = {}
        for term, start, end in zip(distinct.tolist(), starts.tolist(), ends):
            members, values = owner[start:end], weights[order[start:end]]
            if end - start >= DENSE_SHARE * self.size:
                dense = np.zeros(self.size, np.int64)
                dense[members] = values
                members, values = slice(None), dense
            self.of[term] = members, values

    def scores(self, terms: list[int], weights: list[int]) -> np.ndarray:
        """The inner product of a query with every row."""
        total = np.zeros(self.size, np.int64)
        for term, weight in zip(terms, weights):
            if term in self.of:
                members, values = self.of[term]
                total[members] += weight * values
        return total


def _flat(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms per row, and all terms and weights one after the other."""
    def values(name: str) -> np.ndarray:
        return rows[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)

    return (np.fromiter(map(len, rows["terms"]), np.int64, len(rows)), values("terms"),
            values("weights"))


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, from the highest on; ties go to the earlier place."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        chosen = np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])
    else:
        chosen = np.arange(len(scores))
    return chosen[np.lexsort((chosen, -scores[chosen]))]


def _search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Per pair of blocks: the ``k`` best rows of the block for each query of the query block."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(rows):
            return schema.empty_table()
        rows = rows.sort_by("id")
        ids, postings = rows["id"].to_numpy(), Postings(rows)
        lengths, terms, weights = _flat(queries)
        ends, found = np.cumsum(lengths), []
        for query, end, length in zip(queries["id"].to_pylist(), ends.tolist(), lengths.tolist()):
            scores = postings.scores(terms[end - length:end].tolist(), weights[end - length:end].tolist())
            chosen = best(scores, k + 1)
            chosen = chosen[ids[chosen] != query][:k]
            found.append((np.full(len(chosen), query), ids[chosen], scores[chosen]))
        return pa.table(list(map(np.concatenate, zip(*found))), schema=schema)

    return search


def _blocks(rows: DataFrame, terms_per_block: int) -> int:
    """How many blocks the rows fill; a row counts as one term at least."""
    terms = rows.agg(F.sum(F.greatest(F.size("terms"), F.lit(1)))).first()[0]
    return 1 + (terms or 0) // terms_per_block


def top_k(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest inner product with each query, over all rows.

    Both tables have the columns ``id`` (long), ``terms`` (array of distinct whole numbers) and
    ``weights`` (array of long, as many); other columns are ignored.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; ties go to the smaller id, and a query has fewer hits if there
    are fewer rows.  A row never finds the row with its own id.  Rows with a null column take no part.
    Of rows with the same id, only the greatest vector counts.  Scores must fit in a long.
    """
    ship_package(rows.sparkSession)

    def cleaned(table: DataFrame) -> DataFrame:
        vector = F.struct("terms", "weights")
        return (table.dropna(subset=["id", "terms", "weights"]).groupBy("id")
                .agg(F.max(vector).alias("vector")).select("id", "vector.*"))

    queries, rows = cleaned(queries), cleaned(rows)
    row_blocks = _blocks(rows, ROW_BLOCK_TERMS)
    query_blocks = _blocks(queries, QUERY_BLOCK_TERMS)

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for every block of the other table."""
        return (table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .repartition(2 * row_blocks * query_blocks, "row_block", "query_block"))

    asked = dealt(queries, "query_block", query_blocks, "row_block", row_blocks)
    searched = dealt(rows, "row_block", row_blocks, "query_block", query_blocks)
    pair = ["row_block", "query_block"]
    hits = asked.groupBy(*pair).cogroup(searched.groupBy(*pair)).applyInArrow(_search(k), HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
