"""Per-key Bloom filters built and probed with native Spark expressions.

A filter store has one row per key, layer and shard::

    key string, layer int, shard int, shards int, n bigint, m bigint, k int,
    words array<bigint>, expires_at timestamp, created_in int

Each layer of a key is a Bloom filter (Bloom, 1970) for the ``n`` members it was built from.
A layer with more than ``shard_size`` members is split by a hash of the member into
``shards`` filters, so no row ever holds more than about ``1.2 * shard_size`` bytes, however
many members a key has.  Each shard has ``m = -n' ln p / (ln 2)^2`` bits (``n'`` the expected
members per shard, with 5% slack when split) rounded up to whole 64-bit words, and
``k = ceil(-log2 p)`` hash positions.  Positions use double hashing (Kirsch and Mitzenmacher,
2006) of two 64-bit xxHash values, ``(h1 + i * h2) mod m``.  Later loads add a layer instead of
rebuilding, with layer ``j`` given the error budget ``p / 2^(j+1)`` so that the compound
false-positive rate stays below ``p`` (Almeida et al., "Scalable Bloom Filters", 2007).

Building is distributed by ``(key, shard)``: members are exploded into bit positions and OR-ed
per word, and one task holds at most a shard of a key.  Probing joins candidates to their
key's layers, picks the shard from the member's hash, and tests the bits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.installs import instant

_SEED_TEXT = "keelson-bloom"
_SHARD_SEED = "keelson-shard"
#: Members per shard before a layer is split.
SHARD_SIZE = 100_000
FILTER_COLUMNS = ["key", "layer", "shard", "shards", "n", "m", "k", "words"]


def layer_error(error_rate: float, layer: Column) -> Column:
    """Error budget of layer ``j``: ``p / 2^(j+1)``."""
    return F.lit(error_rate) / F.pow(F.lit(2.0), layer + 1)


def _hashes(member: Column) -> tuple[Column, Column]:
    return F.xxhash64(member), F.xxhash64(member, F.lit(_SEED_TEXT))


def member_shard(member: Column, shards: Column) -> Column:
    """The shard of a key's filter that holds a member."""
    return F.pmod(F.xxhash64(member, F.lit(_SHARD_SEED)), shards.cast("bigint")).cast("int")


def _position(h1: Column, h2: Column, m: Column, i: Column) -> Column:
    # Reduce both hashes below m first so that a + i * b never overflows 64 bits.
    a = F.pmod(h1, m)
    b = F.pmod(h2, m - 1) + 1
    return F.pmod(a + i * b, m)


def member_positions(member: Column, m: Column, k: Column) -> Column:
    """The first ``k`` bit positions of a member in a filter of ``m`` bits."""
    h1, h2 = _hashes(member)
    return F.transform(F.sequence(F.lit(0), k - 1), lambda i: _position(h1, h2, m, i.cast("bigint")))


def _bit_mask(bit: Column) -> Column:
    """``1 << bit`` as a 64-bit word (bit 63 gives the sign bit)."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit.cast("int"))


def build_layers(pairs: DataFrame, error_rate: float = 0.01, shard_size: int = SHARD_SIZE) -> DataFrame:
    """One Bloom layer per key from distinct ``(key, member, layer)`` rows.

    ``layer`` is the index the new layer will have in its key's list (0 for a new key); it
    sets the layer's error budget.  An optional ``last_s`` column (newest install second of
    the pair) is carried to the key as its maximum.  Output: the filter columns
    (:data:`FILTER_COLUMNS`) plus ``last_s`` when given.
    """
    carry = ["last_s"] if "last_s" in pairs.columns else []
    extra = [F.max("last_s").alias("last_s")] if carry else []
    sizes = pairs.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("layer").alias("layer"), *extra)
    p = layer_error(error_rate, F.col("layer"))
    shards = F.greatest(F.ceil(F.col("n") / F.lit(shard_size)), F.lit(1)).cast("int")
    per_shard = F.when(shards == 1, F.col("n")).otherwise(F.ceil(F.col("n") / shards * 1.05))
    bits = F.ceil(per_shard * -F.log(p) / F.lit(math.log(2) ** 2))
    m = (F.greatest(F.ceil(bits / 64), F.lit(1)) * 64).cast("bigint")
    k = F.greatest(F.ceil(-F.log2(p)), F.lit(1)).cast("int")
    sizes = sizes.select("key", "n", F.col("layer").cast("int").alias("layer"), shards.alias("shards"),
                         m.alias("m"), k.alias("k"), *carry)
    sized = pairs.select("key", "member").join(sizes, "key")
    # Per-layer values ride along as grouping columns (they depend on the key only).
    keys = ["key", "layer", "shards", "n", "m", "k", *carry]
    # Members move to their shard before they are hashed, so no task holds all members of a hot key.
    sharded = sized.withColumn("shard", member_shard(F.col("member"), F.col("shards"))).repartition("key", "shard")
    positions = sharded.select(
        *keys, "shard", F.explode(member_positions(F.col("member"), F.col("m"), F.col("k"))).alias("_pos"))
    words = positions.groupBy(*keys, "shard", (F.col("_pos") / 64).cast("bigint").alias("_w")) \
        .agg(F.bit_or(_bit_mask(F.col("_pos") % 64)).alias("_bits"))
    per_shard_rows = words.groupBy(*keys, "shard").agg(
        F.map_from_entries(F.collect_list(F.struct("_w", "_bits"))).alias("_map"))
    dense = F.transform(F.sequence(F.lit(0).cast("bigint"), (F.col("m") / 64).cast("bigint") - 1),
                        lambda w: F.coalesce(F.element_at(F.col("_map"), w), F.lit(0).cast("bigint")))
    return per_shard_rows.select("key", "layer", "shard", "shards", "n", "m", "k", dense.alias("words"), *carry)


def bits_set(words: Column, m: Column, k: Column, member: Column) -> Column:
    """True when all ``k`` positions of ``member`` are set in one shard's ``words``."""
    h1, h2 = _hashes(member)

    def bit_set(i: Column) -> Column:
        pos = _position(h1, h2, m, i.cast("bigint"))
        word = F.element_at(words, (pos / 64).cast("int") + 1)
        return word.bitwiseAND(_bit_mask(pos % 64)) != 0

    return F.forall(F.sequence(F.lit(0), k - 1), bit_set)


def probe(candidates: DataFrame, store: DataFrame, as_of=None) -> DataFrame:
    """Add ``maybe_present`` to ``(key, member)`` candidates from the store's filters.

    Never false for a member that was added; false for a key without filters, and, when
    ``as_of`` is given, for a key whose expiry has passed by then.  Candidates are joined to
    their key's layers, each layer's shard is picked from the member's hash, and the shard's
    bits are tested; the joins are equi-joins left to adaptive execution (the store grows with
    the keys).
    """
    if as_of is not None:
        store = store.where(F.col("expires_at") > instant(as_of))
    pairs = candidates.select("key", "member").distinct()
    layers = store.select("key", "layer", "shards").distinct()
    located = pairs.join(layers, "key").withColumn("shard", member_shard(F.col("member"), F.col("shards")))
    shards = store.select("key", "layer", "shard", "m", "k", "words")
    tested = located.join(shards, ["key", "layer", "shard"]).select(
        "key", "member", bits_set(F.col("words"), F.col("m"), F.col("k"), F.col("member")).alias("_hit"))
    hits = tested.groupBy("key", "member").agg(F.bool_or("_hit").alias("_maybe"))
    out = candidates.join(hits, ["key", "member"], "left")
    return out.withColumn("maybe_present", F.coalesce(F.col("_maybe"), F.lit(False))).drop("_maybe")


def filter_sizes(store: DataFrame) -> DataFrame:
    """Per key and layer: members, shards, total bits, hashes and the expected false-positive
    rate ``(1 - e^(-k n' / m))^k`` of its shards (``n'`` members per shard)."""
    per_layer = store.groupBy("key", "layer").agg(
        F.max("n").alias("n"), F.max("shards").alias("shards"), F.max("m").alias("m"), F.max("k").alias("k"))
    per_shard = F.col("n") / F.col("shards")
    expected = F.pow(1 - F.exp(-F.col("k") * per_shard / F.col("m")), F.col("k"))
    return per_layer.select("key", "layer", F.col("n").alias("members"), "shards",
                            (F.col("m") * F.col("shards")).alias("bits"), F.col("k").alias("hashes"),
                            expected.alias("expected_fp"))
