"""Audiences of apps over device keys: how many keys hold an app, and which apps share keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.bloom import bits_set, member_positions, member_shard
from keelson.operators.log import top_k_per_group

#: Members of a key that one task pairs with the others; a key with more is split.
MEMBERS_PER_PIECE = 100

#: Made-up members that measure how often filters hold what was never added, and how they begin.
STRANGERS = 500
_STRANGER = "\x00stranger-"


def audience_overlap(memberships: DataFrame, top: int = 10) -> DataFrame:
    """Per app, the ``top`` other apps found on most of the same keys.

    ``memberships`` has distinct ``(key, member)`` pairs.  Returns ``app, rank, other_app, n_shared``
    and ``share``, the part of the app's keys that also have the other one; ties go to the smaller
    ``other_app``.  A key with very many members is cut into pieces, each of which meets all of its
    members in a task of its own, and pairs are counted before they are shuffled.
    """
    sizes = memberships.groupBy("key").agg(
        F.ceil(F.count(F.lit(1)) / MEMBERS_PER_PIECE).cast("int").alias("pieces"))
    sized = memberships.select("key", "member").join(sizes, "key")
    one = sized.select("key", F.pmod(F.xxhash64("member"), "pieces").cast("int").alias("piece"),
                       F.col("member").alias("app"))
    other = sized.select("key", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"),
                         F.col("member").alias("other_app"))
    once = (one.join(other, ["key", "piece"]).where("app < other_app")
            .groupBy("app", "other_app").agg(F.count(F.lit(1)).alias("n_shared")))
    pairs = once.union(once.select("other_app", "app", "n_shared"))
    best = top_k_per_group(pairs, ["app"], [F.desc("n_shared"), F.asc("other_app")], top, salt_key="other_app")
    keys = memberships.groupBy(F.col("member").alias("app")).agg(F.count(F.lit(1)).alias("n_keys"))
    return best.join(keys, "app").select(
        "app", F.col("rank").cast("int").alias("rank"), "other_app", "n_shared",
        (F.col("n_shared") / F.col("n_keys")).alias("share"))


def member_reach(store: DataFrame, members: DataFrame) -> DataFrame:
    """How many keys of a filter store probably hold each of a fixed list of members.

    ``store`` holds the filters of one load (one layer per key), and ``members`` the column ``member``.
    Returns ``member, n_keys`` and ``expected_false_share``, the part of ``n_keys`` that is expected to be
    false positives, null without keys.  It is measured on the filters themselves: made-up members,
    which no key has, are looked up with the others, and whatever they hit is false.

    Members are looked up in reverse.  Keys with equal filters are tested together, which most small
    ones are.  A filter then only meets the members whose first position is one of its set bits, not
    the whole list.
    """
    strangers = members.sparkSession.range(STRANGERS).select(
        F.concat(F.lit(_STRANGER), F.col("id").cast("string")).alias("member"))
    asked = members.select("member").distinct()
    shape = ["m", "k", "shards", "shard"]
    filters = store.groupBy(*shape, "words").agg(F.count(F.lit(1)).alias("keys")).checkpoint()
    spread = asked.union(strangers).join(filters.select("m", "k", "shards").distinct()).select(
        "member", "m", "k", "shards", member_shard(F.col("member"), F.col("shards")).alias("shard"),
        member_positions(F.col("member"), F.col("m"), F.lit(1))[0].alias("bit"))
    bits = F.filter(F.sequence(F.lit(0).cast("long"), F.col("m") - 1), lambda bit: F.getbit(
        F.element_at("words", (bit / 64).cast("int") + 1), (bit % 64).cast("int")) == 1)
    found = (filters.withColumn("bit", F.explode(bits)).join(spread, [*shape, "bit"])
             .where(bits_set(F.col("words"), F.col("m"), F.col("k"), F.col("member")))
             .groupBy("member").agg(F.sum("keys").alias("n_keys")).checkpoint())

    stranger = F.col("member").startswith(_STRANGER)
    false_hits = (found.where(stranger).agg(F.sum("n_keys")).first()[0] or 0) / STRANGERS
    keys = filters.agg(F.sum(F.col("keys") / F.col("shards"))).first()[0] or 0.0
    n = F.coalesce("n_keys", F.lit(0))
    # Of the keys without the member, as large a share counts all the same as with a made-up one.
    absent = F.lit(keys) - n
    expected = F.lit(false_hits) * absent / (F.lit(max(keys - false_hits, 1.0)) * n)
    return asked.join(found, "member", "left").select(
        "member", n.alias("n_keys"),
        F.when(n > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), expected))).alias("expected_false_share"))
