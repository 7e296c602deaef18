"""Repeated and nearly repeated lines by a deletion-neighbourhood join.

Two lines are near when one item replaced, added or left out turns one into the other.  The items are
words if one of the lines has ``LEAST_WORDS`` words, and that word may not outweigh the rest of the
line.  In shorter lines, and in scripts without spaces, a word is too much of a line, so the items are
characters.  Lines of under ``LEAST_CHARS`` characters and few words are near to equal lines only.

Every line emits the hash of each variant with one item left out.  Lines that share a variant at the
same place differ in that item; a line that equals a variant of another lacks one item.  All lines of
such a group are near each other, so groups stand for their pairs, and very common lines give no more
rows than lines.

Near lines also share their first or their second half, so only lines with a half in common with
another line emit variants.  Lines are taken by document id and line number, and a line goes if it is near
to an earlier one that stays.  A line that is near to dropped lines only therefore stays.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.near_dedup import WordHashes
from keelson.session import ship_package

_HASHES = WordHashes()

#: Words of a line in which one may differ, and characters of a line of fewer words in which one may.
LEAST_WORDS = 5
LEAST_CHARS = 20

#: Sets the hashes of characters apart from those of words.
_CHARACTERS = np.int64(0x5DEECE66D)

#: Text that a task hashes at a time.
PART_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _mix(value: np.ndarray, *tags: np.ndarray | int) -> np.ndarray:
    for tag in tags:
        value = (value ^ np.asarray(tag + 1, np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
        value = value ^ (value >> np.uint64(31))
    return value.view(np.int64)


class Lines:
    """Hashes of the items of many lines in order: whole, in halves, and with each item left out.

    A line is a list of words, or a string as its characters.
    """

    def __init__(self, lines: list[list[bytes]] | list[str]):
        self.sizes = np.fromiter(map(len, lines), np.int64, len(lines))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.longest = int(self.sizes.max(initial=0))
        count = int(self.sizes.sum())
        hashes = np.fromiter(map(_HASHES.__getitem__, chain.from_iterable(lines)), np.uint64, count)
        terms = hashes * _powers(_BASE, self.longest + 1)[np.arange(count) - np.repeat(self.starts, self.sizes)]
        # Sums run on from line to line, so a line's part is the difference of two of them.
        self.upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def _sum(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        return self.upto[start + size] - self.upto[start]

    def whole(self) -> np.ndarray:
        return _mix(self._sum(self.starts, self.sizes), self.sizes)

    def halves(self) -> np.ndarray:
        """Keys of both halves, cut as for a line of this size and of one word less: four a line."""
        back, keys = _powers(_INVERSE, self.longest + 1), []
        for size in (self.sizes, self.sizes - 1):
            first = size // 2
            skipped = self.sizes - (size - first)
            last = self._sum(self.starts + skipped, size - first) * back[skipped]
            keys += [_mix(self._sum(self.starts, first), size, 0), _mix(last, size, 1)]
        return np.stack(keys, axis=1)

    def variants(self) -> np.ndarray:
        """The ``whole`` hash of each line without its n-th item, for each n."""
        start, size = np.repeat(self.starts, self.sizes), np.repeat(self.sizes, self.sizes)
        word = np.arange(len(start))
        rest = self._sum(word + 1, start + size - word - 1) * np.uint64(_INVERSE)
        return _mix(self._sum(start, word - start) + rest, size - 1)


def _lists(sizes: np.ndarray | list[int], items: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), items)


def _in_parts(texts: pa.Array, function: Callable[[list], pa.Array]) -> pa.Array:
    """Apply ``function`` to runs of about ``PART_BYTES`` of text, which bounds a task's memory."""
    part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64) // PART_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return pa.concat_arrays([function(texts[a:b].to_pylist()) for a, b in zip(cuts, cuts[1:])])


def by_characters(words: list[bytes]) -> str:
    """The line whose characters are compared; empty if its words are, or if it is too short."""
    text = b" ".join(words).decode() if len(words) < LEAST_WORDS else ""
    # A line with one character less is compared with lines of the least length.
    return text if len(text) >= LEAST_CHARS - 1 else ""


def _split(texts: list[str | None]) -> pa.Array:
    lines, numbers, sizes = [], [], []
    for text in texts:
        before = len(lines)
        for number, line in enumerate((text or "").encode().split(b"\n")):
            if words := line.split():
                lines.append(words)
                numbers.append(number)
        sizes.append(len(lines) - before)
    hashes, chars = Lines(lines), Lines([by_characters(words) for words in lines])
    keys = np.hstack([hashes.halves(), chars.halves() ^ _CHARACTERS])
    used = np.repeat(np.stack([hashes.sizes >= LEAST_WORDS - 1, chars.sizes > 0], axis=1), 4, axis=1)
    halves = _lists(used.sum(axis=1), pa.array(keys[used]))
    return _lists(sizes, pa.StructArray.from_arrays(
        [pa.array(numbers, pa.int32()), pa.array(hashes.whole()), halves], ["line", "whole", "halves"]))


def _leave_out(lines: list[str]) -> pa.Array:
    """Per line: the hash of its characters and its variants, null where too much is left out."""
    words = [line.encode().split() for line in lines]
    texts = [by_characters(line) for line in words]
    own = Lines(texts)
    items = [line if len(line) >= LEAST_WORDS else text if len(text) >= LEAST_CHARS else ""
             for line, text in zip(words, texts)]
    hashes = Lines(items)
    weights = np.fromiter(map(len, chain.from_iterable(items)), np.int64, int(hashes.sizes.sum()))
    upto = np.concatenate([[0], np.cumsum(weights)])
    whole = np.repeat(upto[hashes.starts + hashes.sizes] - upto[hashes.starts], hashes.sizes)
    kind = np.repeat(np.where(own.sizes > 0, _CHARACTERS, 0), hashes.sizes)
    variants = pa.array(hashes.variants() ^ kind, mask=2 * weights > whole)
    return pa.StructArray.from_arrays(
        [pa.array(own.whole() ^ _CHARACTERS, mask=own.sizes == 0), _lists(hashes.sizes, variants)],
        ["characters", "variants"])


def text_lines(text: Column) -> Column:
    """The lines of a text that have a word: array of ``line`` (from 0), ``whole`` and ``halves``."""
    @F.arrow_udf("array<struct<line: int, whole: long, halves: array<long>>>")
    def split(texts: pa.Array) -> pa.Array:
        return _in_parts(texts, _split)
    return split(text)


def _line_variants(line: Column) -> Column:
    @F.arrow_udf("characters long, variants array<long>")
    def leave_out(lines: pa.Array) -> pa.Array:
        return _in_parts(lines, _leave_out)
    return leave_out(line)


def within_one_edit(a: list | str, b: list | str) -> bool:
    """Whether replacing, adding or removing at most one item turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def near(one: str, two: str) -> bool:
    """Whether two lines are equal but for white space, or near."""
    a, b = sorted((one.encode().split(), two.encode().split()), key=len)
    if a == b:
        return True
    if len(b) < LEAST_WORDS:
        x, y = (b" ".join(words).decode() for words in (a, b))
        return max(len(x), len(y)) >= LEAST_CHARS and within_one_edit(x, y)
    if not within_one_edit(a, b):
        return False
    at = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    changed = max(len(b[at]), len(a[at]) if len(a) == len(b) else 0)
    return changed <= sum(map(len, b)) - len(b[at])


def _verify(a: Column, b: Column) -> Column:
    @F.arrow_udf("boolean")
    def compare(one: pa.Array, two: pa.Array) -> pa.Array:
        return pa.array(map(near, one.to_pylist(), two.to_pylist()), pa.bool_())
    return compare(a, b)


def covered(members: DataFrame) -> DataFrame:
    """Take items in order and drop each that shares a group with an earlier item that stays.

    ``members`` has ``group`` and ``item``.  Returns the dropped items with ``keeper``, the earliest item that
    drops them.  Each round settles the items that come first in all of their groups and those
    that they drop, so the rounds grow with the longest chain of items that wait for each other.
    """
    rounds = []
    while True:
        firsts = (members.groupBy("group").agg(F.min("item").alias("first"), F.max("item").alias("last"))
                  .where("first != last").drop("last"))
        open_rows = members.join(firsts, "group").checkpoint()
        stay = (open_rows.groupBy(F.col("item").alias("keeper"))
                .agg(F.bool_and(F.col("item") == F.col("first")).alias("stays"))
                .where("stays").select("keeper"))
        dropped = (open_rows.where("item != first").join(stay, F.col("first") == F.col("keeper"))
                   .groupBy("item").agg(F.min("keeper").alias("keeper")).checkpoint())
        rounds.append(dropped)
        if dropped.isEmpty():
            return reduce(DataFrame.union, rounds)
        settled = dropped.select("item").union(stay)
        members = open_rows.select("group", "item").join(settled, "item", "left_anti")


def near_lines(lines: DataFrame) -> DataFrame:
    """For distinct lines (``whole``, ``place``, ``text``): those that are near to an earlier line that stays.

    Returns ``whole`` and ``earlier``, the ``whole`` of the earliest such line.
    """
    rows = lines.select("whole", _line_variants(F.col("text")).alias("x")).select("whole", "x.*")
    # Variants are by far the most rows, so they carry only the hash of their line.
    left_out = (rows.select("whole", F.posexplode("variants").alias("word", "variant"))
                .where("variant is not null"))
    dealt = left_out.repartition("variant", "word")
    hashes = rows.select(F.col("whole").alias("short"),
                         F.explode(F.array("whole", "characters")).alias("hash"))
    replaced = (dealt.groupBy(F.col("variant").alias("v"), F.col("word").alias("w"))
                .agg(F.min("whole").alias("least"), F.max("whole").alias("most"))
                .where("least != most").select("v", "w"))
    same = (dealt.join(replaced, (F.col("variant") == F.col("v")) & (F.col("word") == F.col("w")))
            .select(F.xxhash64("variant", "word").alias("group"), "whole"))
    shorter = (left_out.join(hashes, F.col("variant") == F.col("hash"))
               .select(F.xxhash64("whole", "short").alias("group"), F.explode(F.array("whole", "short")).alias("whole")))
    groups = same.union(shorter).distinct().checkpoint()
    members = groups.join(lines.select("whole", "place"), "whole").select("group", F.struct("place", "whole").alias("item"))
    best = covered(members).select(F.col("item.whole").alias("whole"), F.col("keeper.whole").alias("earlier"))
    texts = lines.select(F.col("whole").alias("key"), "text")
    checked = (best.join(texts.toDF("k1", "t1"), F.col("whole") == F.col("k1"))
               .join(texts.toDF("k2", "t2"), F.col("earlier") == F.col("k2")))
    return checked.where(_verify(F.col("t1"), F.col("t2"))).select("whole", "earlier")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its lines that repeat an earlier line of the corpus, exactly or nearly.

    Returns ``id``, ``n_lines`` (lines with a word) and ``repeated`` (their numbers from 0, in order).
    Null texts are empty.  White space between words does not count.  Rows with the same id are one
    document.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = (texts.select("id", F.explode_outer(text_lines(F.col("text"))).alias("x"))
             .select("id", "x.*").checkpoint())
    place = F.struct("id", "line")
    firsts = (found.where("whole is not null").groupBy("whole")
              .agg(F.min(place).alias("place"), F.first("halves").alias("halves")))
    # Both the search for shared halves and the join with them use this one exchange.
    keys = firsts.select("whole", F.explode(F.array_distinct("halves")).alias("half")).repartition("half")
    shared = (keys.groupBy(F.col("half").alias("common"))
              .agg(F.min("whole").alias("least"), F.max("whole").alias("most")).where("least != most"))
    chosen = (keys.join(shared, F.col("half") == F.col("common"), "left_semi")
              .select("whole").distinct().join(firsts.select("whole", "place"), "whole"))
    # Texts are read again only for the documents where a chosen line stands first.
    by_doc = chosen.groupBy(F.col("place.id").alias("doc")).agg(
        F.collect_list(F.struct(F.col("place.line").alias("line"), "whole")).alias("wanted"))
    lines = (texts.join(by_doc, F.col("id") == F.col("doc"))
             .select("id", F.split("text", "\n").alias("lines"), F.explode("wanted").alias("x"))
             .select("x.whole", F.struct("id", "x.line").alias("place"),
                     F.get("lines", F.col("x.line")).alias("text"))
             .dropDuplicates(["whole"]).checkpoint())
    near = near_lines(lines).select(F.col("whole").alias("near"))
    kept = (firsts.select("whole", "place").join(near, F.col("whole") == F.col("near"), "left_anti")
            .select(F.col("whole").alias("kept"), F.col("place").alias("at")))
    repeats = found.join(kept, (F.col("whole") == F.col("kept")) & (F.col("at") == place), "left")
    return repeats.groupBy("id").agg(
        F.count("whole").alias("n_lines"),
        F.array_sort(F.collect_list(F.when(F.col("kept").isNull(), F.col("line")))).alias("repeated"))
