"""Mixing document sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated up to ``MAX_PASSES`` times.
A document's virtual finish time is the number of words its source has sent by then, divided by
the source's target.  Sending all queues in order of finish time until the total budget is spent
gives every source its share of any prefix of the mix.

Cumulative sums are taken in two levels: rows are cut into ranges of their sort key, the ranges
are summed, and only rows of one range are ever sorted together.  A source that holds most of the
corpus is therefore spread over many tasks.  The plan of a mix is one row per source with the
last shuffle position taken in each pass, so texts are filtered where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.sources.tables import join_small

#: How often a document may be taken.
MAX_PASSES = 3

#: About how many rows are sorted together.
ROWS_PER_RANGE = 10_000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shuffle_position(id_col: Column, seed: int = 0) -> Column:
    """A document's place in its source's shuffled order: a non-negative long, equal on reruns."""
    return F.shiftrightunsigned(F.xxhash64(id_col, F.lit(seed)), 1)


def cyclic_weights(rows: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """``weights`` dealt in turn to the sources in code point order, null last."""
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (rows.select("source").distinct()
            .select("source", F.get(cycle, order % len(weights)).alias("weight")))


def source_targets(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Words each source should give: its share of all words by weight.

    A source can give at most ``MAX_PASSES`` times its size.  What it cannot give is shared among
    the others by weight, until no source is above its limit.  Returns ``source``,
    ``source_rows``, ``source_size`` and ``target``; sources without a weight have target 0.
    """
    sizes = rows.groupBy("source").agg(F.count(F.lit(1)).alias("source_rows"),
                                       F.sum("size").alias("source_size"))
    named = weights.select(F.col("source").alias("name"), "weight")
    sources = (sizes.join(named, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
               .withColumn("weight", F.coalesce("weight", F.lit(0.0)))).checkpoint()
    limit = F.col("source_size") * float(MAX_PASSES)
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight, full = 0.0, -1
    while True:
        at_limit = F.lit(per_weight) * F.col("weight") >= limit
        state = sources.agg(
            F.count_if(at_limit).alias("full"),
            F.sum(F.when(at_limit, limit).otherwise(0.0)).alias("given"),
            F.sum(F.when(at_limit, 0.0).otherwise(F.col("weight"))).alias("weight")).first()
        if state.full == full or not state.weight:
            break
        full, per_weight = state.full, (budget - state.given) / state.weight
    return sources.select("source", "source_rows", "source_size",
                          F.least(limit, F.lit(per_weight) * F.col("weight")).alias("target"))


def _with_finish(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Per row, its words sent by the end of the first pass (``sent``), with its source's figures."""
    ranges = F.ceil(F.col("source_rows") / ROWS_PER_RANGE)
    part = F.floor(F.col("position") / F.lit(2.0 ** 63) * ranges)
    named = sources.withColumnRenamed("source", "name")
    cut = (join_small(rows, named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
           .withColumn("part", part))
    before = Window.partitionBy("in_source").orderBy("in_part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (cut.groupBy(F.col("source").alias("in_source"), F.col("part").alias("in_part"))
              .agg(F.sum("size").alias("part_size"))
              .withColumn("start", F.coalesce(F.sum("part_size").over(before), F.lit(0)))
              .drop("part_size"))
    # Rows at the same position finish together, so a cut never depends on their order.
    upto = Window.partitionBy("source", "part").orderBy("position").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    same_part = (F.col("source").eqNullSafe(F.col("in_source"))) & (F.col("part") == F.col("in_part"))
    return (cut.withColumn("within", F.sum("size").over(upto))
            .join(starts, same_part).withColumn("sent", F.col("start") + F.col("within")))


def _last_finish(queue: DataFrame, budget: int, rows: int) -> float:
    """The latest finish time at which everything sent so far fits the budget."""
    ranges = max(1, rows // ROWS_PER_RANGE)
    queue = queue.withColumn("slot", F.floor(F.col("finish") * ranges))
    running = Window.orderBy("slot")
    slots = queue.groupBy("slot").agg(F.sum("size").alias("size")).withColumn(
        "sent", F.sum("size").over(running))
    over = slots.where(F.col("sent") > budget).orderBy("slot").first()
    if over is None:
        return float("inf")
    upto = Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (queue.where(F.col("slot") == over.slot)
            .withColumn("sent", F.sum("size").over(upto) + (over.sent - over["size"]))
            .where(F.col("sent") <= budget).agg(F.max("finish")).first()[0])
    return over.slot / ranges if last is None else last


def plan_mix(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Which documents a mix takes: one row per source.

    ``rows`` (``source``, ``size``, ``position``) is read several times, so it should be a table
    or a checkpoint.  ``weights`` has ``source`` and ``weight``.  Returns ``source``,
    ``source_size``, ``target`` and ``last_positions``: for each pass, the last position taken, or
    -1.  A null source is a source of its own.  The mix holds as many words as the corpus, up to
    one document; an empty table gives an empty plan.
    """
    sources = source_targets(rows, weights)
    totals = sources.agg(F.sum("source_rows").alias("rows"),
                         F.sum("source_size").alias("size")).first()
    finish = _with_finish(rows, sources).where("size > 0 and target > 0").select(
        "source", "position", "size",
        F.explode(F.transform(
            F.sequence(F.lit(0), F.lit(MAX_PASSES - 1)),
            lambda n: F.struct(n.alias("pass"), ((n * F.col("source_size") + F.col("sent"))
                                                 / F.col("target")).alias("finish")))).alias("turn")
    ).select("source", "position", "size", "turn.*").checkpoint()
    last = _last_finish(finish, totals["size"] or 0, totals["rows"] or 0)
    taken = (finish.where(F.col("finish") <= last).groupBy(F.col("source").alias("name"))
             .agg(*[F.max(F.when(F.col("pass") == n, F.col("position"))).alias(f"last{n}")
                    for n in range(MAX_PASSES)]))
    lasts = [F.coalesce(F.col(f"last{n}"), F.lit(-1)) for n in range(MAX_PASSES)]
    return (sources.join(taken, F.col("source").eqNullSafe(F.col("name")), "left")
            .select("source", "source_size", "target", F.array(*lasts).alias("last_positions"))
            .checkpoint())


def take(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (how often the mix takes the row) to ``rows``.

    ``rows`` needs ``source`` and ``position``; other columns pass through.
    """
    copies = F.size(F.filter("last_positions", lambda last: F.col("position") <= last))
    named = plan.withColumnRenamed("source", "name")
    return (join_small(rows, named, F.col("source").eqNullSafe(F.col("name")))
            .withColumn("copies", copies).drop("name", "last_positions"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source") -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it.

    Sources weigh 1, 2 and 3 in turn.  All columns of ``docs`` come back unchanged.
    """
    key = [F.col(source_col).alias("source"), shuffle_position(F.col(id_col)).alias("position")]
    rows = docs.select(*key, word_count(F.col(text_col)).alias("size")).checkpoint()
    plan = plan_mix(rows, cyclic_weights(rows))
    return (take(docs.select(*key, F.struct("*").alias("doc")), plan)
            .select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select("doc.*"))
