"""Quality rules on documents: tokeniser fertility with bands per language, and word statistics.

Fertility says how well a public vocabulary fits a text.  Ordinary prose of a language has a
typical number of characters per token, a small share of bytes that the vocabulary cannot spell,
and a typical spread of tokens.  Garbled text, encoded data and endless repetition lie far away
from it.  The bands come from the whole corpus: per language and length, the median plus and minus a
multiple of the median deviation.  Groups of few texts lean on the bands of similar groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import ship_package
from keelson.sources.tables import join_small

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"

ASCII_SPACE = " \t\n\v\f\r"

#: Words in a window that is looked for twice in a text.
WINDOW = 8

#: Fertility measures that have bands.
MEASURES = ("chars_per_token", "byte_share", "token_entropy")

#: Half width of a band in median deviations, and the least half width of each measure, which only
#: keeps a very uniform corpus from having bands of almost no width.
DEVIATIONS = 8.0
LEAST_WIDTH = {"chars_per_token": 0.1, "byte_share": 0.05, "token_entropy": 0.08}

#: Texts that the bands of other groups count for beside a group's own texts.  Each length further away,
#: and another language, make a group's texts count for less among them.
BORROWED = 50
PER_LENGTH, OTHER_LANGUAGE = 0.1, 0.01

#: Words that a worker remembers before it starts afresh; this bounds its memory only.
KNOWN_WORDS = 400_000

MEASURED = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_tokens long, chars_per_token double, byte_share double, token_entropy double")


def repeated_words(words: list[bytes]) -> int:
    """Number of words inside windows of ``WINDOW`` words that occur twice or more."""
    count = len(words) - WINDOW + 1
    if count < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    windows = np.zeros(count, np.uint64)
    for n in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[n:n + count]
    order = np.sort(windows)
    again = order[1:][order[1:] == order[:-1]]
    if not len(again):
        return 0
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(windows, again))
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(covered)))


def repeated_lines(text: str) -> int:
    """Number of lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(ASCII_SPACE)]
    return len(lines) - len(set(lines))


class Fertility(dict):
    """Measures texts with a SentencePiece model; maps words to their packed token ids.

    Tokens never reach over a word's start, so words are encoded once and remembered.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = self.model.get_piece_size()
        self.is_byte = np.array([self.model.is_byte(n) for n in range(self.size)])

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        ids = self.model.encode(word.decode())
        packed = self[word] = np.array(ids, "<u4").tobytes()
        return packed

    def measure(self, text: str) -> tuple:
        """The figures of ``MEASURED``; those of fertility are null for a text without words."""
        words = text.encode().split()
        word_chars = len(text) - sum(map(text.count, ASCII_SPACE))
        base = (len(words), word_chars, sum(map(text.count, SYMBOLS)), repeated_lines(text),
                repeated_words(words))
        ids = np.frombuffer(b"".join(map(self.__getitem__, words)), "<u4")
        if not len(ids):
            return *base, 0, None, None, None
        counts = np.bincount(ids, minlength=self.size)
        share = counts[counts > 0] / len(ids)
        # The largest entropy that a text of this length can have is a fair scale for its own.
        most = np.log2(min(len(ids), self.size)) if len(ids) > 1 else 1.0
        entropy = float(-(share * np.log2(share)).sum() / most)
        return (*base, len(ids), word_chars / len(ids), float(counts[self.is_byte].sum() / len(ids)),
                entropy)


@lru_cache(maxsize=1)
def _fertility(model: bytes) -> Fertility:
    return Fertility(model)


def text_measures(spark: SparkSession, model_file: str, text: Column) -> Column:
    """The figures of a text as a struct; null counts as an empty text."""
    ship_package(spark)
    with open(model_file, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    names = [field.split()[0] for field in MEASURED.split(", ")]
    kinds = [pa.int64()] * 6 + [pa.float64()] * 3

    @F.arrow_udf(MEASURED)
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fertility = _fertility(model.value)
        for texts in batches:
            rows = [fertility.measure(t.as_py() or "") for t in texts]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.StructArray.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)

    return measure(text)


def _means(columns: list[str], weight: Column) -> list[Column]:
    return [(F.sum(F.col(c) * weight) / F.sum(weight)).alias(c) for c in columns]


def language_bands(measured: DataFrame) -> DataFrame:
    """The middle and the half width of each measure's band, per ``lang`` and ``scale``.

    Texts of a language are compared with texts of about the same length (``scale``), since short
    texts vary more.  Quartiles are approximate, so a group of any size needs bounded memory.

    A text alone in its group would be its own median, so each group's figures are averaged with those
    of other lengths of its language and of all languages.  Where these differ among themselves, or are
    further away than the next length, the band is wider.
    """
    quartiles = {m: F.percentile_approx(m, [0.25, 0.5, 0.75], 1000) for m in MEASURES}
    found = measured.groupBy("lang", "scale").agg(
        F.count(F.lit(1)).alias("texts"), *[q.alias(m) for m, q in quartiles.items()])
    groups = found.select(
        "lang", "scale", "texts", *[F.col(m)[1].alias(f"{m}_middle") for m in MEASURES],
        *[(F.col(m)[1] * F.col(m)[1]).alias(f"{m}_square") for m in MEASURES],
        *[((F.col(m)[2] - F.col(m)[0]) / 2).alias(f"{m}_width") for m in MEASURES]).checkpoint()
    figures = groups.columns[3:]

    band = groups.select(F.col("lang").alias("band_lang"), F.col("scale").alias("band_scale"))
    own_language = band.join(groups, F.col("lang").eqNullSafe(F.col("band_lang"))
                             & (F.col("scale") != F.col("band_scale"))).drop("lang")
    lengths = groups.groupBy("scale").agg(
        (F.sum("texts") * OTHER_LANGUAGE).alias("weight"), *_means(figures, F.col("texts")))
    near = own_language.withColumnRenamed("texts", "weight").unionByName(band.crossJoin(lengths))
    near = near.withColumn("distance", F.abs(F.col("scale") - F.col("band_scale")))
    figures.append("distance")
    near = near.groupBy("band_lang", "band_scale").agg(
        *_means(figures, F.col("weight") * F.pow(F.lit(PER_LENGTH), F.col("distance"))))
    near = near.select("band_lang", "band_scale", *[F.col(c).alias(f"near_{c}") for c in figures])

    both = groups.join(near, F.col("lang").eqNullSafe(F.col("band_lang"))
                       & (F.col("scale") == F.col("band_scale")))
    lent = BORROWED / (F.col("texts") + BORROWED)
    further = F.greatest(F.col("near_distance") - 1, F.lit(0.0))
    bands = []
    for m in MEASURES:
        middle, width = F.col(f"near_{m}_middle"), F.col(f"near_{m}_width")
        spread = F.sqrt(F.greatest(F.col(f"near_{m}_square") - middle * middle, F.lit(0.0)))
        half = ((F.col(f"{m}_width") * (1 - lent) + width * lent) * DEVIATIONS
                + (spread + further * LEAST_WIDTH[m]) * lent)
        bands += [(F.col(f"{m}_middle") * (1 - lent) + middle * lent).alias(f"{m}_middle"),
                  F.greatest(half, F.lit(LEAST_WIDTH[m])).alias(f"{m}_width")]
    return both.select("band_lang", "band_scale", *bands)


def judge(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> DataFrame:
    """Per row of ``docs``: its measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts with under 20 words and texts of which over 30 % of the words are
    in repeated windows.  Of the others, which alone set the bands, ``kept`` are those inside all bands
    of their language; a null language is a language of its own.
    """
    text = text_measures(docs.sparkSession, model_file, F.col(text_col))
    measured = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                           text.alias("m")).select("id", "lang", "m.*")
    scale = F.floor(F.log2(F.greatest(F.col("n_tokens"), F.lit(1))) / 2)
    measured = measured.withColumn("scale", scale).checkpoint()
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    banded = join_small(measured, language_bands(measured.where(~failed)).checkpoint(),
                        F.col("lang").eqNullSafe(F.col("band_lang"))
                        & (F.col("scale") == F.col("band_scale")), "left")
    inside = F.lit(True)
    for m in MEASURES:
        inside &= F.abs(F.col(m) - F.col(f"{m}_middle")) <= F.col(f"{m}_width")
    return (banded.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & F.coalesce(inside, F.lit(False)))
            .select("id", *measured.columns[1:-1], "base_failed", "kept"))
