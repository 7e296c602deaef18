"""Grouping spelling variants: rare words that are one edit away from a much more frequent one.

One edit changes the letter counts of a word by little: an inserted letter raises one count, a
replaced one also lowers another.  A k-d tree over letter counts therefore finds the words that may
be near another one.  The upper levels of a tree cut the vocabulary into cells, each searched by one
task; words on the border of a cell are looked up in the cells next to it, too.  Inside a cell, the
words of each length get a tree of their own.  What its boxes do not rule out is compared letter by
letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.session import ship_package

#: What separates words: everything but Latin letters.
NO_LETTERS = r"[^A-Za-zÀ-ÿ]+"

#: Words with fewer letters or occurrences are not grouped.
LEAST_LETTERS, LEAST_COUNT = 7, 2

#: A variant's usual form is at least this many times as frequent.
FORM_RATIO = 10

#: Words of the sample that the cells are cut by.  Words per cell, letter counts per leaf, and pairs
#: compared at a time, which bound a task's memory.
SAMPLE_WORDS = 50_000
CELL_WORDS = 32_768
LEAF_GROUPS = 8
COMPARED_PAIRS = 1 << 21

#: Letters are counted in 32 classes, up to 4 of each: count c sets the lowest c of the class's 4 bits.
CLASSES, LEVELS = 32, 4


def letter_runs(text: Column) -> Column:
    """The words of a text, with A-Z lower-cased; a null text has none."""
    runs = F.filter(F.split(F.coalesce(text, F.lit("")), NO_LETTERS), lambda run: run != "")
    return F.transform(runs, _lower)


def _lower(run: Column) -> Column:
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    ascii_only = F.octet_length(run) == F.length(run)
    return F.when(ascii_only, F.lower(run)).otherwise(F.translate(run, upper, upper.lower()))


def unary_counts(letters: np.ndarray) -> np.ndarray:
    """Letter counts of words of one length (rows of Latin-1 codes), in unary, as two 64-bit numbers."""
    classes = (letters & (CLASSES - 1)) + np.arange(len(letters))[:, None] * CLASSES
    counts = np.bincount(classes.ravel(), minlength=len(letters) * CLASSES)
    unary = counts.reshape(-1, CLASSES, 1) > np.arange(LEVELS)
    return np.packbits(unary.reshape(len(letters), -1), axis=1).view(np.uint64)


def _bits(values: np.ndarray) -> np.ndarray:
    """Number of bits set in each pair of numbers."""
    ones = np.bitwise_count(values)
    return ones[:, 0] + ones[:, 1]


def _within(counts: np.ndarray, others: np.ndarray, lost: int) -> np.ndarray:
    """Whether the letter counts of each pair differ by at most one more letter and ``lost`` fewer."""
    return (_bits(others & ~counts) <= 1) & (_bits(counts & ~others) <= lost)


class LetterTree:
    """K-d tree over letter counts: each node asks whether a word has a letter at least n times.

    ``low`` and ``high`` are the corners of a node's box.  With ``whole_space`` the boxes of the
    leaves fill the space between them, so that they also hold words that the tree was not built from.
    """

    def __init__(self, counts: np.ndarray, leaf_size: int, whole_space: bool = False):
        self.children, self.tests, boxes, self.members = [], [], [], []
        everything = np.full(2, np.iinfo(np.uint64).max)
        pending = [(np.arange(len(counts)), np.zeros(2, np.uint64), everything)]
        for rows, low, high in pending:
            own = counts[rows]
            if not whole_space and len(own):
                low, high = np.bitwise_and.reduce(own), np.bitwise_or.reduce(own)
            boxes.append((low, high))
            test, child = np.zeros(2, np.uint64), -1
            if len(own) > leaf_size:
                held = np.unpackbits(own.view(np.uint8), axis=1).sum(axis=0, dtype=np.int64)
                best = int(np.argmin(np.abs(2 * held - len(own))))
                if 0 < held[best] < len(own):
                    bit = np.zeros(8 * own.itemsize * 2, np.uint8)
                    bit[best] = 1
                    test, child = np.packbits(bit).view(np.uint64), len(pending)
                    has = (own & test).any(axis=1)
                    pending += [(rows[~has], low, high & ~test), (rows[has], low | test, high)]
            self.tests.append(test)
            self.children.append(child)
            self.members.append(rows if child < 0 else rows[:0])
        self.children, self.tests = np.array(self.children), np.array(self.tests)
        self.low, self.high = (np.array(corner) for corner in zip(*boxes))

    def leaf(self, counts: np.ndarray) -> np.ndarray:
        """The leaf whose box holds each word."""
        nodes = np.zeros(len(counts), np.int64)
        while (inner := self.children[nodes] >= 0).any():
            has = (counts & self.tests[nodes]).any(axis=1)
            nodes = np.where(inner, self.children[nodes] + has, nodes)
        return nodes

    def reach(self, counts: np.ndarray, lost: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, leaf) where a word gets into the leaf's box by one more letter and ``lost`` fewer."""
        rows, nodes = np.arange(len(counts)), np.zeros(len(counts), np.int64)
        found = []
        while len(rows):
            own = counts[rows]
            near = (_bits(self.low[nodes] & ~own) <= 1) & (_bits(own & ~self.high[nodes]) <= lost)
            rows, nodes = rows[near], nodes[near]
            child = self.children[nodes]
            found.append((rows[child < 0], nodes[child < 0]))
            rows, child = rows[child >= 0], child[child >= 0]
            rows, nodes = np.concatenate([rows, rows]), np.concatenate([child, child + 1])
        return tuple(map(np.concatenate, zip(*found))) if found else (rows, nodes)


def _bytes_differ(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many letters each pair of words differs; the words are rows of 64-bit numbers."""
    number = np.zeros(len(a), np.uint8)
    low = np.uint64(0x7F7F7F7F7F7F7F7F)
    for column in range(a.shape[1]):
        changed = a[:, column] ^ b[:, column]
        number += np.bitwise_count((((changed & low) + low) | changed) & ~low)
    return number


def _one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each pair of words (rows of letters) differs by one inserted letter."""
    start = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return start + end >= short.shape[1]


def _products(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Numbers the pairs of a member of one group and one of another, for many pairs of groups.

    Takes the group sizes and yields, for a bounded number of pairs at a time, the pair of groups and
    the two members' places in their groups.
    """
    number = left * right
    ends = np.cumsum(number)
    total = int(ends[-1]) if len(ends) else 0
    for first in range(0, total, COMPARED_PAIRS):
        last = min(total, first + COMPARED_PAIRS)
        groups = np.arange(*np.searchsorted(ends, (first, last - 1), side="right") + (0, 1))
        begin = ends[groups] - number[groups]
        taken = np.minimum(ends[groups], last) - np.maximum(begin, first)
        group = np.repeat(groups, taken)
        place = np.arange(first, last) - np.repeat(begin, taken)
        yield group, place // right[group], place % right[group]


class WordGroups:
    """Words of one length (rows of Latin-1 codes), grouped by their letter counts."""

    def __init__(self, letters: np.ndarray):
        self.letters = letters
        self.packed = np.zeros((len(letters), -(-letters.shape[1] // 8) * 8), np.uint8)
        self.packed[:, :letters.shape[1]] = letters
        self.packed = self.packed.view(np.uint64)
        counts = unary_counts(letters).view(np.dtype([("a", np.uint64), ("b", np.uint64)])).ravel()
        distinct, group = np.unique(counts, return_inverse=True)
        self.counts = distinct.view(np.uint64).reshape(-1, 2)
        self.members = np.argsort(group, kind="stable")
        self.sizes = np.bincount(group, minlength=len(distinct))
        self.starts = np.cumsum(self.sizes) - self.sizes


def near_pairs(short: WordGroups, long: WordGroups) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of words of ``short`` and ``long`` that are one edit apart, as their row numbers.

    The words of ``long`` have as many letters as those of ``short``, or one more.
    """
    inserted = long.letters.shape[1] - short.letters.shape[1]
    tree = LetterTree(long.counts, LEAF_GROUPS)
    sizes = np.array([len(m) for m in tree.members])
    members, starts = np.concatenate(tree.members), np.cumsum(sizes) - sizes
    rows, leaves = tree.reach(short.counts, 1 - inserted)
    for pair, _, place in _products(np.ones(len(rows), np.int64), sizes[leaves]):
        left, right = rows[pair], members[starts[leaves[pair]] + place]
        near = _within(short.counts[left], long.counts[right], 1 - inserted)
        left, right = left[near], right[near]
        for pair, a, b in _products(short.sizes[left], long.sizes[right]):
            one = short.members[short.starts[left[pair]] + a]
            other = long.members[long.starts[right[pair]] + b]
            if inserted:
                near = _one_inserted(short.letters[one], long.letters[other])
            else:
                near = _bytes_differ(short.packed[one], long.packed[other]) == 1
            yield one[near], other[near]


def search_cell(words: np.ndarray, counts: np.ndarray, home: np.ndarray) -> Iterator[tuple]:
    """Per word with near words in a cell: the word, their number, and the most frequent one's count
    and spelling.

    ``home`` marks the words of the cell.  The others visit it from other cells, and pairs of two
    visitors are not looked for.
    """
    by_frequency = np.lexsort((words, -counts))
    rank = np.empty(len(words), np.int64)
    rank[by_frequency] = np.arange(len(words))
    number, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))

    def note(word: np.ndarray, near: np.ndarray) -> None:
        np.add.at(number, word, 1)
        np.minimum.at(best, word, rank[near])

    lengths = np.char.str_len(words)
    groups = {}
    for length in np.unique(lengths).tolist():
        for name, chosen in (("home", home), ("visitors", ~home), ("all", True)):
            rows = np.flatnonzero((lengths == length) & chosen)
            if len(rows):
                text = "".join(words[rows].tolist()).encode("latin-1")
                letters = np.frombuffer(text, np.uint8).reshape(-1, length)
                groups[length, name] = rows, WordGroups(letters)
    for length in np.unique(lengths).tolist():
        for short, long in (((length, "all"), (length, "home")), ((length, "all"), (length + 1, "home")),
                            ((length, "home"), (length + 1, "visitors"))):
            if short in groups and long in groups:
                (left, a), (right, b) = groups[short], groups[long]
                for one, other in near_pairs(a, b):
                    one, other = left[one], right[other]
                    note(one, other)
                    # Two words of the cell that have the same length find each other.
                    back = ~(home[one] & home[other]) | (lengths[one] != lengths[other])
                    note(other[back], one[back])
    for n in np.flatnonzero(number).tolist():
        form = by_frequency[best[n]]
        yield str(words[n]), int(number[n]), int(counts[form]), str(words[form])


CELL_ROWS = "cell int, word string, n long, home boolean"
FOUND = "word string, n_near long, form_n long, form string"


def _word_vectors(words: np.ndarray) -> np.ndarray:
    """Unary letter counts of words of any lengths."""
    lengths = np.char.str_len(words)
    vectors = np.zeros((len(words), 2), np.uint64)
    for length in np.unique(lengths).tolist():
        same = lengths == length
        text = "".join(words[same].tolist()).encode("latin-1")
        vectors[same] = unary_counts(np.frombuffer(text, np.uint8).reshape(-1, length))
    return vectors


def _cut_into_cells(counts: DataFrame, total: int) -> DataFrame:
    """Each word in its own cell, and in the cells behind it that a word near it may be in."""
    share = min(1.0, SAMPLE_WORDS / max(total, 1))
    drawn = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = np.array([r.word for r in counts.where(drawn).select("word").collect()], str)
    cells = math.ceil(total / CELL_WORDS)
    tree = LetterTree(_word_vectors(np.sort(sample)), math.ceil(len(sample) / max(cells, 1)), True)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _word_vectors(np.array(batch["word"].to_pylist(), str))
            own = tree.leaf(vectors)
            rows, leaves = tree.reach(vectors)
            visited = leaves >= own[rows]
            rows, leaves = rows[visited], leaves[visited]
            yield pa.record_batch({
                "cell": pa.array(leaves, pa.int32()), "word": batch["word"].take(pa.array(rows)),
                "n": batch["n"].take(pa.array(rows)), "home": pa.array(leaves == own[rows])})

    return counts.mapInArrow(assign, CELL_ROWS).repartition(2 * len(tree.children), "cell")


def _search(cell: pa.Table) -> pa.Table:
    found = list(search_cell(np.array(cell["word"].to_pylist(), str), cell["n"].to_numpy(),
                             cell["home"].to_numpy()))
    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form_n", pa.int64()),
                        ("form", pa.string())])
    return pa.table(list(map(list, zip(*found))) or [[]] * 4, schema=schema)


def _last_forms(forms: DataFrame, steps: int) -> DataFrame:
    """Follow each word's ``form`` to the last one, ``root``; a chain has at most ``steps`` steps."""
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = links.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")).checkpoint()
    return links


def spelling_variants(words: DataFrame) -> DataFrame:
    """Group the spellings of a corpus, given one row per occurrence in the column ``word``.

    Returns one row per word of at least ``LEAST_LETTERS`` letters and ``LEAST_COUNT`` occurrences:
    ``word``; ``n``, its occurrences; ``n_near``, how many other words differ in one inserted, deleted
    or replaced letter; ``form``, the most frequent of these, if it is ``FORM_RATIO`` times as frequent
    as the word (ties: the first in code-point order), and ``form_n``, its occurrences; and ``root``,
    where the forms lead from the word, itself if it has none.  Null words and words with anything but
    Latin letters (see ``letter_runs``) are left out, and other columns are ignored.
    """
    ship_package(words.sparkSession)
    counts = (words.where(F.length("word") >= LEAST_LETTERS).groupBy("word")
              .agg(F.count(F.lit(1)).alias("n"))
              .where((F.col("n") >= LEAST_COUNT) & ~F.col("word").rlike(NO_LETTERS)).checkpoint())
    total, most = counts.agg(F.count("n"), F.max("n")).first()
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    near = (_cut_into_cells(counts, total).groupBy("cell").applyInArrow(_search, FOUND)
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")))
    usual = -F.col("best.less") >= FORM_RATIO * F.col("n")
    grouped = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")).checkpoint()
    # Each step multiplies the number of occurrences, so chains have fewer steps than it has digits.
    roots = _last_forms(grouped.where("form is not null"), len(str(most or 0)))
    return grouped.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
