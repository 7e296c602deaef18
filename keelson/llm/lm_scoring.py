"""Scoring texts with a bigram language model smoothed by deleted interpolation.

The probability of a token mixes its maximum-likelihood estimate after the previous token with its
smoothed share of all tokens.  The mixture weight depends on how often the previous token was seen,
in powers of two, and expectation-maximisation learns it on documents whose own counts are deleted.

No table of counts fits one machine, so documents are scored in blocks.  Each block asks for the counts
of its distinct n-grams.  The requests are cut by ranges of the n-gram's hash, summed per range, and the
answers go back to the blocks in the order asked.  What is shuffled are packed arrays of distinct
n-grams, never one row per token, and texts that were compressed once for all steps that read them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.near_dedup import WordHashes
from keelson.session import ship_package

#: Bytes of text in a block, and hash ranges per block.
BLOCK_BYTES = 12_000_000
RANGES_PER_BLOCK = 1

#: Added to every count of the base model.
SMOOTHING = 0.1

#: Of ten folds of the documents, the one that is not learnt from and the one that tunes weights.
FOLDS, HELD_OUT_FOLD, TUNING_FOLD = 10, 0, 1

#: Bins per doubling of the ratio between the two estimates, when weights are learned.
RATIO_BINS = 8

EM_ROUNDS = 60

#: The token that ends every text; it also stands before the first word.
END = np.uint64(0x5EED0E0D)

_HASHES = WordHashes()


def fold(id_col: Column) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``FOLDS``."""
    return F.coalesce(F.crc32(id_col.cast("string")) % FOLDS, F.lit(FOLDS - 1))


def compressed(text: Column) -> Column:
    """Each text in UTF-8, compressed on its own; null counts as empty."""
    @F.arrow_udf("binary")
    def compress(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((zstandard.compress((t.as_py() or "").encode(), 1) for t in texts), pa.binary(),
                           size=len(texts))
    return compress(text)


class Block:
    """The tokens of a block's documents, and its distinct unigrams and bigrams.

    A-Z is lower-cased and words are separated by ASCII white space.
    """

    def __init__(self, texts: pa.ChunkedArray):
        """``texts`` as :func:`compressed` gives them."""
        parts = []
        for chunk in texts.chunks:
            for text in chunk:
                words = zstandard.decompress(text.as_py()).lower().split()
                parts += [np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words)), [END]]
        lengths = np.array([len(p) + 1 for p in parts[::2]])
        tokens = np.concatenate(parts).astype(np.uint64)
        self.starts, self.lengths = np.cumsum(lengths) - lengths, lengths
        before = np.roll(tokens, 1)
        before[0] = END
        pairs = (before * np.uint64(0x9E3779B97F4A7C15)) ^ tokens
        pairs = (pairs ^ (pairs >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        self.grams, self.places = [], []
        for values in (tokens, pairs):
            distinct, place = np.unique(values, return_inverse=True)
            self.grams.append(distinct)
            self.places.append(place.astype(np.int32))

    def counts(self, order: int, learnt: np.ndarray) -> np.ndarray:
        """How often each distinct n-gram occurs in the documents that are ``learnt`` from."""
        tokens = np.repeat(learnt, self.lengths)
        return np.bincount(self.places[order][tokens], minlength=len(self.grams[order]))


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes; equal bytes of all numbers stand together."""
    size = values.dtype.itemsize
    return zstandard.compress(values.view(np.uint8).reshape(-1, size).T.tobytes(), 1)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _requests(ranges: int) -> Callable[[pa.Table], pa.Table]:
    """Per block: its distinct n-grams with their counts, cut by hash range."""
    bounds = np.array([n * (1 << 64) // ranges for n in range(1, ranges)], np.uint64)

    def ask(docs: pa.Table) -> pa.Table:
        block = Block(docs["text"])
        learnt = np.array(docs["fold"].to_pylist()) != HELD_OUT_FOLD
        rows = []
        for order, grams in enumerate(block.grams):
            counts = block.counts(order, learnt).astype(np.uint32)
            cuts = [0, *np.searchsorted(grams, bounds).tolist(), len(grams)]
            rows += [(docs["block"][0].as_py(), order, n, _pack(grams[a:b]), _pack(counts[a:b]))
                     for n, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        return pa.table(list(map(list, zip(*rows))), schema=pa.schema([
            ("block", pa.int64()), ("order", pa.int32()), ("part", pa.int32()),
            ("grams", pa.binary()), ("counts", pa.binary())]))
    return ask


def _answers(blocks: int) -> Callable[[pa.Table], pa.Table]:
    """Per range: the counts over all blocks, for each block in the order that it asked.

    Blocks from ``blocks`` on tune the weights.  They also get the counts of all tuning blocks.
    """
    def answer(asked: pa.Table) -> pa.Table:
        asked = asked.sort_by("block")
        tuning = np.array(asked["block"].to_pylist()) >= blocks
        grams = [_unpack(g, np.uint64) for g in asked["grams"].to_pylist()]
        sizes = np.array([len(g) for g in grams])
        counts = np.concatenate([_unpack(c, np.uint32) for c in asked["counts"].to_pylist()])
        distinct, place = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(place, counts, len(distinct)).astype(np.uint32)
        tuned = np.bincount(place, counts * np.repeat(tuning, sizes), len(distinct)).astype(np.uint32)
        ends = np.cumsum(sizes)
        parts = [place[e - s:e] for e, s in zip(ends, sizes)]
        first = np.arange(len(parts)) == 0
        return pa.table({
            "block": asked["block"], "order": asked["order"], "part": asked["part"],
            "totals": pa.array([_pack(totals[p]) for p in parts], pa.binary()),
            "tuned": pa.array([_pack(tuned[p]) if t else None for p, t in zip(parts, tuning)],
                              pa.binary()),
            "tokens": pa.array(np.where(first, int(totals.sum()), 0), pa.int64()),
            "types": pa.array(np.where(first, int((totals > 0).sum()), 0), pa.int64())})
    return answer


ANSWER = "block long, order int, part int, totals binary, tuned binary, tokens long, types long"


def _gather(answers: pa.Table, column: str) -> list[np.ndarray]:
    """A block's counts of its distinct unigrams and bigrams, in their order."""
    rows = sorted(answers.select(["order", "part", column]).to_pylist(),
                  key=lambda r: (r["order"], r["part"]))
    return [np.concatenate([_unpack(r[column], np.uint32) for r in rows if r["order"] == order])
            .astype(np.int64) for order in (0, 1)]


def _estimates(block: Block, counts: list[np.ndarray], tokens: int, types: int) -> tuple:
    """Per token: its count, its base probability, its share after the previous token, and the
    previous token's count."""
    own = counts[0][block.places[0]]
    base = (own + SMOOTHING) / (tokens + SMOOTHING * (types + 1))
    before = np.roll(own, 1)
    before[0] = own[-1]
    after = counts[1][block.places[1]] / np.maximum(before, 1)
    return own, base, after, before


def _bucket(before: np.ndarray) -> np.ndarray:
    return np.where(before > 0, np.log2(np.maximum(before, 1)).astype(int) + 1, 0)


def learn_weights(events: list[tuple[int, int, int]]) -> list[float]:
    """Weight of the bigram estimate per bucket of the previous token's count.

    ``events`` are (bucket, bin of the ratio between the estimates, tokens); bin null means that the
    bigram was not seen.  Bucket 0, an unseen previous token, has weight 0.
    """
    weights = [0.0] * 65
    for bucket in {e[0] for e in events} - {0}:
        own = [(0.0 if b is None else 2.0 ** ((b + 0.5) / RATIO_BINS), n) for k, b, n in events
               if k == bucket]
        ratio, number = np.array(own, float).T
        weight = 0.5
        for _ in range(EM_ROUNDS):
            weight = float((number * weight * ratio / (weight * ratio + 1 - weight)).sum()
                           / number.sum())
            weight = min(weight, 1 - 1e-6)
        weights[bucket] = weight
    # A count that the tuning documents never met is treated like the next smaller one.
    met = {e[0] for e in events}
    for bucket in range(2, 65):
        if bucket not in met:
            weights[bucket] = weights[bucket - 1]
    return weights


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model learnt from all documents outside the held-out fold.

    Returns one row per row of ``docs``: ``id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (base model alone) and ``score``, both log10.  A null
    text is empty and consists of its end.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(text_col)), F.count(F.lit(1))).first()
    blocks = 1 + (size[0] or 0) // BLOCK_BYTES
    rows = docs.select(F.col(id_col).alias("id"), compressed(F.col(text_col)).alias("text"),
                       F.octet_length(text_col).alias("bytes"), fold(F.col(id_col)).alias("fold"))
    tuning = F.when(F.col("fold") == TUNING_FOLD, blocks).otherwise(0)
    # The tuning fold is small, so fewer blocks hold it.
    number = F.when(F.col("fold") == TUNING_FOLD, 1 + blocks // FOLDS).otherwise(blocks)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", "bytes"), number) + tuning).drop("bytes")

    answers = (rows.groupBy("block").applyInArrow(
        _requests(int(blocks * RANGES_PER_BLOCK)),
        "block long, order int, part int, grams binary, counts binary")
        .groupBy("order", "part").applyInArrow(_answers(int(blocks)), ANSWER).checkpoint())
    tokens, types = answers.where("order = 0").agg(F.sum("tokens"), F.sum("types")).first()
    tokens, types = tokens or 0, types or 0

    def tune(docs: pa.Table, found: pa.Table) -> pa.Table:
        block = Block(docs["text"])
        tuned = _gather(found, "tuned")
        kept = [total - own for total, own in zip(_gather(found, "totals"), tuned)]
        _, base, after, before = _estimates(block, kept, tokens, types)
        bins = np.full(len(base), -(1 << 20))
        seen = after > 0
        bins[seen] = np.floor(np.log2(after[seen] / base[seen]) * RATIO_BINS)
        events, number = np.unique(np.stack([_bucket(before), bins]), axis=1, return_counts=True)
        return pa.table({"bucket": events[0], "bin": pa.array(events[1], mask=events[1] == -(1 << 20)),
                         "tokens": number})

    is_tuning = F.col("block") >= blocks
    events = (rows.where(is_tuning).groupBy("block").cogroup(answers.where(is_tuning).groupBy("block"))
              .applyInArrow(tune, "bucket long, bin long, tokens long")
              .groupBy("bucket", "bin").agg(F.sum("tokens")).collect())
    weights = np.array(learn_weights([tuple(e) for e in events]))

    def score(docs: pa.Table, found: pa.Table) -> pa.Table:
        block = Block(docs["text"])
        own, base, after, before = _estimates(block, _gather(found, "totals"), tokens, types)
        weight = weights[_bucket(before)]

        def total(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, block.starts)

        return pa.table({
            "id": docs["id"], "held_out": np.array(docs["fold"].to_pylist()) == HELD_OUT_FOLD,
            "n_tokens": block.lengths, "n_known": total((own > 0).astype(np.int64)),
            "train_tokens": np.full(len(docs), tokens), "base_score": total(np.log10(base)),
            "score": total(np.log10(weight * after + (1 - weight) * base))})

    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double"))
