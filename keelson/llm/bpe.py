"""Byte-level BPE encoding and decoding with a public vocabulary.

A text is split into pieces (words with their leading space, numbers, punctuation, white space)
and each piece is merged on its own.  A segment tree holds the rank of every adjacent pair, so
its root is the leftmost pair of lowest rank, and each merge updates three leaves in logarithmic
time.  Pieces that a worker has not met yet are merged side by side in arrays.  Token ids are packed as little-endian
unsigned 32-bit integers, the layout that training loaders map into memory.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from keelson.session import ship_package

#: Every character, to look up the members of a Unicode class once.
_CHARACTERS = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))


def _members(unicode_class: str) -> str:
    """A Unicode class as ranges for ``re``, which lacks these classes but is twice as fast."""
    runs = (run[0] for run in regex.finditer(f"{unicode_class}+", _CHARACTERS))
    return "".join(f"\\U{ord(run[0]):08x}-\\U{ord(run[-1]):08x}" for run in runs)


@lru_cache(maxsize=1)
def piece_pattern() -> re.Pattern:
    """The split pattern of the vocabulary."""
    letter, number, space = map(_members, (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+"
                      rf"| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+")


#: Pieces that a worker remembers before it starts afresh, characters that it splits at a time, and
#: symbols merged side by side.  They bound its memory and do not change results.
KNOWN_PIECES = 300_000
SPLIT_CHARACTERS = 1 << 20
MERGED_CELLS = 1 << 17

#: Longest piece, in bytes, that is merged side by side with others.
WIDEST_MERGED = 64

#: Rank of a pair that cannot be merged.
NO_PAIR = 1 << 62


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files.

    Bytes with a visible Latin-1 character stand for themselves; the others follow from U+0100.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (byte for byte in range(256) if byte not in visible)
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(others)}


class PairTrees:
    """Minimum segment trees over the adjacent pairs of many pieces, merged side by side.

    A leaf holds ``rank * width + position`` of the pair that starts at a position, so a tree's
    root is its piece's leftmost pair of lowest rank.  Removed and missing symbols are -1.
    """

    def __init__(self, symbols: np.ndarray, merges: MergeTable):
        """``symbols``: one row of symbol ids per piece, ended by -1, with a width of 2**n + 1."""
        self.merges = merges
        count, self.width = len(symbols), symbols.shape[1] - 1
        self.symbols = symbols
        steps = np.arange(self.width + 1, dtype=np.int32)
        self.after = np.tile(np.minimum(steps + 1, self.width), (count, 1))
        self.before = np.tile(np.where(steps, steps - 1, self.width).astype(np.int32), (count, 1))
        self.nodes = np.empty((count, 2 * self.width), np.int64)
        rows = np.arange(count)[:, None]
        self.nodes[:, self.width:] = self._leaves(rows, steps[None, :-1])
        for level in (1 << n for n in reversed(range(self.width.bit_length() - 1))):
            pairs = self.nodes[:, 2 * level:4 * level]
            self.nodes[:, level:2 * level] = np.minimum(pairs[:, ::2], pairs[:, 1::2])

    def _leaves(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        ranks = self.merges.ranks(self.symbols[rows, positions],
                                  self.symbols[rows, self.after[rows, positions]])
        return np.where(ranks < NO_PAIR, ranks * self.width + positions, NO_PAIR)

    def _update(self, rows: np.ndarray, positions: np.ndarray, leaves: np.ndarray) -> None:
        node = positions + self.width
        self.nodes[rows, node] = leaves
        for _ in range(self.width.bit_length() - 1):
            leaves = np.minimum(leaves, self.nodes[rows, node ^ 1])
            node = node >> 1
            self.nodes[rows, node] = leaves

    def merge(self) -> np.ndarray:
        """Merge each root's pair until no pair can be merged; returns the symbols."""
        rows = np.arange(len(self.symbols))
        while len(rows):
            root = self.nodes[rows, min(1, 2 * self.width - 1)]
            live = root < NO_PAIR
            rows, root = rows[live], root[live]
            left = root % self.width
            right = self.after[rows, left]
            self.symbols[rows, left] = self.merges.merged[root // self.width]
            self.symbols[rows, right] = -1
            follower = self.after[rows, right]
            self.after[rows, left] = follower
            self.before[rows, follower] = left
            self._update(rows, right, np.full(len(rows), NO_PAIR))
            self._update(rows, left, self._leaves(rows, left))
            earlier = self.before[rows, left]
            inner = earlier < self.width
            self._update(rows[inner], earlier[inner], self._leaves(rows[inner], earlier[inner]))
        return self.symbols


class MergeTable:
    """Ranks of the pairs that can be merged, and the symbol that each rank makes."""

    def __init__(self, pairs: list[tuple[int, int]], merged: list[int]):
        keys = np.array([left << 32 | right for left, right in pairs], np.int64)
        self._rank = np.argsort(keys, kind="stable")
        self._keys = keys[self._rank]
        self.merged = np.array(merged, np.int32)
        self.rank_of = {pair: rank for rank, pair in enumerate(pairs)}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32) | right
        found = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((right >= 0) & (self._keys[found] == keys), self._rank[found], NO_PAIR)


class Tokenizer(dict):
    """Encodes and decodes texts; as a dictionary, it maps known pieces to packed token ids."""

    def __init__(self, definition: str):
        """``definition`` is the JSON text of a byte-level BPE tokenizer file."""
        super().__init__()
        config = json.loads(definition)
        vocabulary = config["model"]["vocab"]
        symbols = byte_symbols()
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.bytes_of = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, number in vocabulary.items():
            self.bytes_of[number] = bytes(symbols[c] for c in token)
        for token, number in self.special.items():
            self.bytes_of[number] = token.encode()
        self.byte_ids = np.array([vocabulary[c] for c, _ in sorted(symbols.items(),
                                                                   key=lambda item: item[1])])
        pairs = [tuple(p.split(" ")) if isinstance(p, str) else tuple(p)
                 for p in config["model"]["merges"]]
        self.merges = MergeTable([(vocabulary[a], vocabulary[b]) for a, b in pairs],
                                 [vocabulary[a + b] for a, b in pairs])
        longest_first = sorted(self.special, key=len, reverse=True)
        self.specials = re.compile(f"({'|'.join(map(re.escape, longest_first))})")

    def _merge_all(self, pieces: set[str]) -> dict[str, bytes]:
        """Packed ids of distinct pieces, many of about the same length merged at a time."""
        done, by_width = {}, {}
        for piece in pieces:
            width = 1 << (len(piece.encode()) - 1).bit_length()
            if width > WIDEST_MERGED:
                done[piece] = self._merge_long(piece.encode())
            else:
                by_width.setdefault(width, []).append(piece)
        for width, group in by_width.items():
            step = MERGED_CELLS // width
            for start in range(0, len(group), step):
                part = group[start:start + step]
                encoded = [p.encode() for p in part]
                letters = np.frombuffer(b"".join(e.ljust(width, b"\0") for e in encoded), np.uint8)
                ids = np.full((len(part), width + 1), -1, np.int32)
                ids[:, :-1] = self.byte_ids[letters.reshape(-1, width)]
                lengths = np.array([len(e) for e in encoded])
                ids[np.arange(width + 1) >= lengths[:, None]] = -1
                ids = PairTrees(ids, self.merges).merge()
                packed = ids[ids >= 0].astype("<u4").tobytes()
                ends = (4 * np.cumsum((ids >= 0).sum(axis=1))).tolist()
                done.update(zip(part, (packed[a:b] for a, b in zip([0, *ends], ends))))
        return done

    def _merge_long(self, piece: bytes) -> bytes:
        """The same for one long piece, whose tree is kept in a list."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        length, size = len(ids), 1 << (len(ids) - 1).bit_length()
        after, before = [*range(1, length), -1], [*range(-1, length - 1)]

        def leaf(left: int) -> int:
            rank = self.merges.rank_of.get((ids[left], ids[after[left]])) if after[left] > 0 else None
            return NO_PAIR if rank is None else rank * size + left

        nodes = [NO_PAIR] * size + [leaf(n) for n in range(length)] + [NO_PAIR] * (size - length)
        for n in range(size - 1, 0, -1):
            nodes[n] = min(nodes[2 * n], nodes[2 * n + 1])

        def update(position: int, value: int) -> None:
            n = position + size
            nodes[n] = value
            while n > 1:
                value = min(value, nodes[n ^ 1])
                n >>= 1
                nodes[n] = value

        while nodes[1] < NO_PAIR:
            rank, left = divmod(nodes[1], size)
            right = after[left]
            ids[left], ids[right] = int(self.merges.merged[rank]), -1
            after[left] = after[right]
            if after[left] > 0:
                before[after[left]] = left
            update(right, NO_PAIR)
            update(left, leaf(left))
            if left:
                update(before[left], leaf(before[left]))
        return np.array([n for n in ids if n >= 0], "<u4").tobytes()

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Packed token ids of each text; the strings of special tokens become those tokens."""
        find, split, size = piece_pattern().findall, [], 0
        for text in texts:
            parts = self.specials.split(text) if self.special else [text]
            split.append([part if n % 2 else find(part) for n, part in enumerate(parts)])
            size += len(text)
            if size >= SPLIT_CHARACTERS:
                yield from self._pack(split)
                split, size = [], 0
        yield from self._pack(split)

    def _pack(self, split: list[list]) -> list[bytes]:
        """Packed ids of texts given as pieces, with a special token at every second place."""
        new = {piece for parts in split for part in parts[::2] for piece in part}
        if len(self) > KNOWN_PIECES:
            self.clear()
        self.update(self._merge_all(new.difference(self)))
        return [b"".join(np.array([self.special[part]], "<u4").tobytes() if n % 2
                         else b"".join(map(self.__getitem__, part)) for n, part in enumerate(parts))
                for parts in split]

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids; bytes that are not UTF-8 become U+FFFD."""
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors="replace")


def parts_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The values of all batches, in order, as arrays of about ``SPLIT_CHARACTERS`` bytes.

    The ids of a text take more room than the text, so a worker holds those of one part only.
    """
    for values in batches:
        sizes = pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SPLIT_CHARACTERS
        cuts = (np.flatnonzero(np.diff(part)) + 1).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(values)]):
            yield values[start:end]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    """One tokenizer per worker process, with the pieces it remembers."""
    return Tokenizer(definition)


class BytePairCodec:
    """Column functions that encode and decode with one tokenizer file.

    The file is read where this object is made and sent to the workers once.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        ship_package(spark)
        with open(tokenizer_file, encoding="utf-8") as file:
            definition = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = _tokenizer(definition.value)
            for texts in parts_of(batches):
                yield pa.array(tokenizer.encode_all(t.as_py() or "" for t in texts),
                               pa.binary(), size=len(texts))

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = _tokenizer(definition.value)
            for ids in parts_of(batches):
                yield pa.array((tokenizer.decode(i.as_py() or b"") for i in ids), pa.string(),
                               size=len(ids))

        @F.arrow_udf("ids binary, decoded string")
        def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = _tokenizer(definition.value)
            for texts in parts_of(batches):
                ids = pa.array(tokenizer.encode_all(t.as_py() or "" for t in texts), pa.binary(),
                               size=len(texts))
                decoded = pa.array((tokenizer.decode(i.as_py()) for i in ids), pa.string(),
                                   size=len(ids))
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        self._encode, self._decode, self._code = encode, decode, code

    def encode(self, text: Column) -> Column:
        """Packed token ids of a whole text; a null or empty text has none."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The text of packed token ids; null counts as no ids."""
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """Both in one step: ``ids`` of a whole text, and the text ``decoded`` from them.

        Encoding and decoding in two steps takes twice the Python workers, each with a tokenizer.
        """
        return self._code(text)


def token_count(ids: Column) -> Column:
    """Number of tokens in packed ids."""
    return F.floor(F.octet_length(ids) / 4)
