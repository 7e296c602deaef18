"""Near-duplicate documents by MinHash and a multi-index Hamming join.

A document's signature holds a few bits of the MinHash of its word shingles at each of ``POSITIONS``
positions; two signatures differ at as many positions as their shingle sets differ.  The join cuts
the indexed part of a signature into chunks, more of them for a lower similarity.  Two signatures are
found if one chunk differs at one position at most, by the chunk's keys with each position left out in
turn.

Documents with equal shingle sets are one node.  Within a bucket, only pairs with its most connected
member are compared first, so a large group of copies gives as many pairs as members.  Members that
are not linked to it are then compared with the others of its family, in blocks, until links join
them or no pair is left to try.  Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import connected_components
from keelson.session import ship_package

#: Positions of a signature.
POSITIONS = 128

#: Least chunks of the indexed part, positions in a chunk, and bits of each position in a key.
LEAST_CHUNKS, CHUNK_POSITIONS, KEY_BITS = 7, 6, 12

#: Share of the links at the very threshold that the index may miss.
MISSED = 1 / 30_000

#: Members of a family in a block, and shingles in it; a task compares two blocks.
BLOCK = 2048
BLOCK_SHINGLES = 2_000_000

#: Shingles that are hashed for a signature at a time, and distinct words that a worker remembers.
SIGNED_SHINGLES = 4096
KNOWN_WORDS = 200_000

_MULTIPLIERS = np.random.default_rng(1).integers(1, 1 << 32, (2, POSITIONS), np.uint32) | np.uint32(1)


def least_agreement(percent: int) -> int:
    """Positions at which the signatures of two linked documents agree at least.

    Each position agrees with the probability ``percent`` / 100, so that four standard deviations
    below the mean leave out about one link in 30,000 at the very threshold.
    """
    p = percent / 100
    return int(POSITIONS * p - 4 * (POSITIONS * p * (1 - p)) ** 0.5)


def index_chunks(percent: int) -> int:
    """Chunks that find all but ``MISSED`` of the links at the threshold, as far as positions go."""
    p, most = percent / 100, POSITIONS // CHUNK_POSITIONS
    apart = 1 - p ** CHUNK_POSITIONS - CHUNK_POSITIONS * p ** (CHUNK_POSITIONS - 1) * (1 - p)
    return next((n for n in range(LEAST_CHUNKS, most) if apart ** n <= MISSED), most)


class WordHashes(dict):
    """64-bit hashes of words, equal in every process."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = WordHashes()


def shingles(text: str, size: int) -> np.ndarray:
    """Distinct hashes of the text's shingles of ``size`` words, in order.

    Words are separated by ASCII white space and A-Z is lower-cased.  A text with fewer words is one
    shingle; a text without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    count = max(1, len(words) - size + 1)
    mixed = np.full(count, min(len(words), size), np.uint64)
    for n in range(min(len(words), size)):
        mixed = (mixed ^ hashes[n:n + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(found: np.ndarray) -> np.ndarray:
    """The lowest hash of a shingle set under each of ``POSITIONS`` hash functions."""
    folded = (found >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(POSITIONS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(folded), SIGNED_SHINGLES):
        part = folded[start:start + SIGNED_SHINGLES, None] * _MULTIPLIERS[0] + _MULTIPLIERS[1]
        np.minimum(lowest, part.min(axis=0), out=lowest)
    return lowest


def index_keys(lowest: np.ndarray, chunks: int) -> list[int]:
    """A key for each chunk and each position left out of it."""
    # Multiplying spreads a low hash over the bits that are kept.
    kept = (lowest[:chunks * CHUNK_POSITIONS] * np.uint32(0x9E3779B1)) >> np.uint32(32 - KEY_BITS)
    keys = []
    for chunk, bits in enumerate(kept.reshape(chunks, CHUNK_POSITIONS).tolist()):
        for left_out in range(CHUNK_POSITIONS):
            key = 0
            for n, value in enumerate(bits):
                if n != left_out:
                    key = key << KEY_BITS | value
            keys.append(xxhash.xxh3_64_intdigest(f"{chunk},{left_out},{key}") >> 1)
    return keys


def text_signature(text: Column, size: int, chunks: int) -> Column:
    """Struct of ``n_shingles``, ``digest`` of the set, ``signature`` and ``keys``; null is empty."""
    types = {"n_shingles": pa.int64(), "digest": pa.binary(), "signature": pa.binary(),
             "keys": pa.list_(pa.int64())}

    @F.arrow_udf("n_shingles long, digest binary, signature binary, keys array<long>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for t in texts:
                found = shingles(t.as_py() or "", size)
                lowest = signature(found)
                spread = (lowest * np.uint32(0x9E3779B1)) >> np.uint32(24)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()),
                             spread.astype(np.uint8).tobytes(),
                             index_keys(lowest, chunks) if len(found) else []))
            columns = list(zip(*rows)) or [()] * len(types)
            yield pa.StructArray.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, types.values())], names=list(types))

    return sign(text)


def bucket_stars(nodes: DataFrame) -> DataFrame:
    """Pairs of each bucket's members with its leader, the member that shares the most buckets.

    Returns ``node`` and ``leader``, each pair once.
    """
    keys = nodes.select("node", F.explode("keys").alias("key"))
    sizes = keys.groupBy(F.col("key").alias("shared")).count().where("count > 1")
    members = keys.join(sizes, F.col("key") == F.col("shared")).select("node", "key", "count")
    reach = members.groupBy(F.col("node").alias("of")).agg(F.sum("count").alias("reach"))
    leaders = (members.join(reach, F.col("node") == F.col("of"))
               .groupBy(F.col("key").alias("shared"))
               .agg(F.max(F.struct("reach", (-F.col("node")).alias("least"))).alias("top"))
               .select("shared", (-F.col("top.least")).alias("leader")))
    return (members.join(leaders, F.col("key") == F.col("shared"))
            .where("node != leader").select("node", "leader").distinct())


def _agreement(left: Column, right: Column) -> Column:
    @F.arrow_udf("int")
    def agree(a: pa.Array, b: pa.Array) -> pa.Array:
        one, two = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, POSITIONS)
                    for x in (a, b))
        return pa.array((one == two).sum(axis=1), pa.int32())
    return agree(left, right)


@lru_cache(maxsize=256)
def _cached_shingles(text: str, size: int) -> np.ndarray:
    return shingles(text, size)


def overlap(a: np.ndarray, b: np.ndarray, percent: int) -> tuple[int, bool]:
    """Shingles that both sets hold, and whether these are ``percent`` % of their union at least."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both, 100 * both >= percent * (len(a) + len(b) - both)


def confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Add ``common`` (shingles that both full sets hold) and ``linked`` to pairs of nodes."""
    @F.arrow_udf("common long, linked boolean")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        common, linked = [], []
        for one, two in zip(a.to_pylist(), b.to_pylist()):
            both, link = overlap(_cached_shingles(one, size), _cached_shingles(two, size), percent)
            common.append(both)
            linked.append(link)
        return pa.StructArray.from_arrays([pa.array(common, pa.int64()),
                                           pa.array(linked, pa.bool_())], names=["common", "linked"])

    a, b = pairs.columns[:2]
    first = texts.select(F.col("node").alias("n1"), F.col("text").alias("t1"))
    second = texts.select(F.col("node").alias("n2"), F.col("text").alias("t2"))
    return (pairs.join(first, F.col(a) == F.col("n1")).join(second, F.col(b) == F.col("n2"))
            .select(*pairs.columns, compare("t1", "t2").alias("found"))
            .select(*pairs.columns, "found.*"))


def family_links(stars: DataFrame, nodes: DataFrame, texts: DataFrame, size: int,
                 percent: int) -> DataFrame:
    """Links within a leader's family that join members which its own links leave apart.

    ``stars`` has ``node``, ``leader``, ``common`` and ``linked``.  Pairs whose overlaps with the
    leader, or whose signatures, rule a link out are skipped, and so are pairs that other links
    already join.  The rest are compared on their full sets, so that a block returns fewer links than
    it has members, and all of them keep their class.
    """
    sizes = nodes.select(F.col("node").alias("n"), "n_shingles", "signature")
    rows = stars.join(sizes, F.col("node") == F.col("n")).drop("n")
    loose = rows.groupBy(F.col("leader").alias("head")).agg(
        F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("shingles"),
        F.count_if(~F.col("linked")).alias("loose")).where("loose > 0 and members > 1")
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK, F.col("shingles") / BLOCK_SHINGLES))
    rows = (rows.join(loose, F.col("leader") == F.col("head"))
            .join(texts.select(F.col("node").alias("n"), "text"), F.col("node") == F.col("n"))
            .withColumn("blocks", F.least(blocks, "members").cast("int"))
            .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("leader", F.least("block", "other").alias("low"),
                    F.greatest("block", "other").alias("high"), "block", "node", "common", "linked",
                    "n_shingles", "signature", "text"))
    least = least_agreement(percent)

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("node")
        node, block, text = part.node.to_numpy(), part.block.to_numpy(), part.text.to_numpy(object)
        linked, count = part.linked.to_numpy(bool), part.n_shingles.to_numpy()
        common = part.common.fillna(-1).to_numpy()
        # Without a known overlap, nothing is ruled out by it.
        inside = np.where(common < 0, count, common)
        outside = np.where(common < 0, count, count - common)
        signs = np.frombuffer(b"".join(part.signature), np.uint8).reshape(-1, POSITIONS)
        apart = part.low.iloc[0] != part.high.iloc[0]
        # Members that are linked to the leader are one group from the start.
        group = np.where(linked, -1, np.arange(len(node)))
        sets: dict[int, np.ndarray] = {}

        def shingles_of(n: int) -> np.ndarray:
            if n not in sets:
                sets[n] = shingles(text[n], size)
            return sets[n]

        found = []
        for n in range(len(node) - 1):
            rest = slice(n + 1, None)
            most = np.minimum(inside[n], inside[rest]) + np.minimum(outside[n], outside[rest])
            maybe = ((100 * most >= percent * (count[n] + count[rest] - most))
                     & (group[rest] != group[n]))
            if apart:
                maybe &= block[rest] != block[n]
            at = n + 1 + np.flatnonzero(maybe)
            agreement = (signs[at] == signs[n]).sum(axis=1)
            # The likeliest links come first, since each can spare many others.
            order = np.argsort(-agreement, kind="stable")
            for other in at[order[agreement[order] >= least]].tolist():
                if group[other] != group[n] and overlap(shingles_of(n), shingles_of(other), percent)[1]:
                    found.append((node[n], node[other]))
                    group[group == group[other]] = group[n]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return rows.groupBy("leader", "low", "high").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its near-duplicate class.

    Two documents are linked when their shingle sets' similarity is at least ``percent`` / 100.
    Returns ``id``, ``n_shingles`` and ``component_id``, the smallest id that links reach.  A text
    without words is linked with nothing.  Ids are whole numbers; a row with a null id is linked
    with nothing either.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = (texts.select("id", text_signature(F.col("text"), shingle_words, index_chunks(percent)).alias("s"))
              .select("id", "s.*").checkpoint())
    usable = signed.where("n_shingles > 0 and id is not null")
    sets = usable.groupBy("digest").agg(F.min("id").alias("node"))
    nodes = (usable.join(sets.select("node"), F.col("id") == F.col("node"), "left_semi")
             .dropDuplicates(["id"]).withColumnRenamed("id", "node"))
    nodes = nodes.checkpoint()
    node_texts = texts.where("text is not null").withColumnRenamed("id", "node").dropDuplicates(["node"])

    signs = nodes.select("node", "signature")
    stars = (bucket_stars(nodes)
             .join(signs.toDF("n1", "s1"), F.col("node") == F.col("n1"))
             .join(signs.toDF("n2", "s2"), F.col("leader") == F.col("n2"))
             .select("node", "leader", _agreement(F.col("s1"), F.col("s2")).alias("agreement"))
             .checkpoint())
    likely = F.col("agreement") >= least_agreement(percent)
    checked = confirm(stars.where(likely).drop("agreement"), node_texts, shingle_words, percent)
    checked = checked.unionByName(stars.where(~likely).select(
        "node", "leader", F.lit(None).cast("long").alias("common"), F.lit(False).alias("linked"))
    ).checkpoint()
    links = checked.where("linked").select("node", "leader").union(
        family_links(checked, nodes, node_texts, shingle_words, percent))
    classes = connected_components(links)

    of_set = (sets.join(classes.withColumnRenamed("node", "member"), F.col("node") == F.col("member"),
                        "left").select(F.col("digest").alias("set"),
                                       F.coalesce("component", "node").alias("component")))
    in_set = (F.col("digest") == F.col("set")) & (F.col("n_shingles") > 0) & F.col("id").isNotNull()
    return (signed.select("id", "n_shingles", "digest").join(of_set, in_set, "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id")))
