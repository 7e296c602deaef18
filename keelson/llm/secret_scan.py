"""Finding secrets in texts: known formats, and random strings by two character Markov models.

One model describes random strings, the other ordinary identifiers.  A long token whose characters
follow each other as in a random string, by their log-likelihood ratio, is reported as ``random``.
Both models are trained on labelled samples: long words of the corpus are ordinary, and their
SHA-256 digests, written in hexadecimal and base 64, are random.  Everything runs as SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pattern of each known format, in the order of the report.
FORMATS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}

#: Least length of an assigned value.
LEAST_VALUE = 8

#: Tokens that the Markov models judge, and the words that they learn from.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"[A-Za-z_]{12,}"

#: Documents whose words the models are trained on, the log-likelihood ratio from which a token
#: counts as random, and the count given to unseen pairs.
SAMPLE_DOCUMENTS = 5_000
LEAST_RATIO = 16.0
UNSEEN = 0.5

#: Places are summed in blocks of this many matches, so that a text may hold very many.
SUMMED = 256

#: Characters have codes below this.
CODES = 128


def _pairs(token: Column) -> Column:
    """Index of each pair of neighbouring characters of an ASCII token."""
    codes = F.transform(F.split(token, ""), F.ascii)
    return F.zip_with(F.slice(codes, F.lit(1), F.greatest(F.size(codes) - 1, F.lit(0))),
                      F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0))),
                      lambda a, b: a * CODES + b)


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Training strings (``token``, ``random``) from the long words of sampled documents.

    The sample holds at most ``SAMPLE_DOCUMENTS`` rows, those whose ids hash lowest, so reruns agree.
    """
    # A fifth more rows than needed are let through to the sort, whatever the size of the table.
    share = min(1.0, 1.2 * SAMPLE_DOCUMENTS / max(docs.count(), 1))
    place = F.shiftrightunsigned(F.xxhash64("id"), 1)
    texts = (docs.select("id", "text").where(place / 2.0 ** 63 <= share)
             .orderBy(place, "id").limit(SAMPLE_DOCUMENTS))
    words = texts.select(F.explode(F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(IDENTIFIER), F.lit(0))).alias("word")).distinct()
    digest = F.sha2("word", 256)
    kinds = F.array(F.struct(F.col("word").alias("token"), F.lit(False).alias("random")),
                    F.struct(digest.alias("token"), F.lit(True).alias("random")),
                    F.struct(F.base64(F.unhex(digest)).alias("token"), F.lit(True).alias("random")))
    return words.select(F.explode(kinds).alias("sample")).select("sample.*")


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random to ordinary, of each pair's second character after its first.

    The result has ``CODES`` squared entries whatever the size of the samples.
    """
    counts = (samples.select("random", F.explode(_pairs(F.col("token"))).alias("pair"))
              .groupBy("pair").agg(F.count_if("random").alias("random"),
                                   F.count_if(~F.col("random")).alias("ordinary"))).collect()
    tables = {kind: [UNSEEN] * CODES ** 2 for kind in ("random", "ordinary")}
    for row in counts:
        for kind, table in tables.items():
            table[row.pair] += row[kind]
    ratios = []
    for first in range(CODES):
        part = slice(first * CODES, (first + 1) * CODES)
        random, ordinary = tables["random"][part], tables["ordinary"][part]
        scale = math.log(sum(ordinary) / sum(random))
        ratios += [math.log(r / o) + scale for r, o in zip(random, ordinary)]
    return ratios


def _with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it for every match."""
    return F.transform(F.array(value), use)[0]


def _sum(values: Column, first: Column, number: Column) -> Column:
    return F.aggregate(F.slice(values, first, number), F.lit(0), lambda a, b: a + b)


def _spans(kind: str, hits: str, gaps: str, wanted: Callable[[Column, Column], Column]) -> Column:
    """Spans of the matches ``hits`` that are ``wanted``, where ``gaps`` is the text between them."""
    rank = [*FORMATS, "random"].index(kind)
    chosen = F.filter(F.transform(hits, lambda hit, n: F.struct(
        n.alias("n"), F.length(hit).alias("length"), wanted(hit, n).alias("wanted"))),
        lambda match: match["wanted"])
    advances = F.zip_with(hits, gaps, lambda hit, gap: F.coalesce(F.length(hit), F.lit(0))
                          + F.length(gap))

    def located(advance: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(advance) / SUMMED).cast("int")),
                             lambda n: _sum(advance, n * SUMMED + 1, F.lit(SUMMED)))

        def spans(block: Column) -> Column:
            def span(match: Column) -> Column:
                # A match ends after all blocks of advances before its own, and those up to it.
                full = F.floor((match["n"] + 1) / SUMMED).cast("int")
                end = (_sum(block, F.lit(1), full)
                       + _sum(advance, full * SUMMED + 1, match["n"] + 1 - full * SUMMED))
                return F.struct((end - match["length"]).alias("start"), F.lit(rank).alias("rank"),
                                end.alias("end"), F.lit(kind).alias("kind"))
            return F.transform(chosen, span)
        return _with_value(blocks, spans)
    return _with_value(advances, located)


def _matches(docs: DataFrame, kind: str, pattern: str) -> DataFrame:
    """Add the matches of a pattern and the text between them; most texts have none."""
    found = F.col("text").rlike(pattern)
    none = F.array().cast("array<string>")
    return docs.withColumns({
        f"{kind}_hits": F.when(found, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
        .otherwise(none),
        f"{kind}_gaps": F.when(found, F.split("text", pattern, -1)).otherwise(none)})


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Secrets in each text of ``docs`` (``id``, ``text``): ``id``, ``base`` and ``spans``.

    Both are arrays of ``start``, ``rank``, ``end`` and ``kind`` in order of start and kind, in code
    points with the end exclusive.  ``base`` holds the known formats; ``spans`` adds random strings
    that overlap none of them.  Null texts count as empty.
    """
    rows = docs.select("id", F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern in {**FORMATS, "random": CANDIDATE}.items():
        rows = _matches(rows, kind, pattern)
    values = F.when(F.size("assign_hits") > 0,
                    F.regexp_extract_all("text", F.lit(FORMATS["assign"]), F.lit(2)))
    # A constant text becomes one constant array, which spares a join with the table.
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")

    def is_random(token: Column, n: Column) -> Column:
        ratio = F.aggregate(_pairs(token), F.lit(0.0), lambda a, pair: a + F.get(table, pair))
        return ratio >= LEAST_RATIO

    assigned = _with_value(values, lambda value: _spans(
        "assign", "assign_hits", "assign_gaps", lambda hit, n: F.length(F.get(value, n)) >= LEAST_VALUE))
    base = F.concat(assigned, *[_spans(kind, f"{kind}_hits", f"{kind}_gaps", lambda hit, n: F.lit(True))
                                for kind in FORMATS if kind != "assign"])
    rows = rows.select("id", F.array_sort(base).alias("base"),
                       _spans("random", "random_hits", "random_gaps", is_random).alias("random"))
    free = F.filter("random", lambda new: ~F.exists(
        "base", lambda old: (old["start"] < new["end"]) & (new["start"] < old["end"])))
    return rows.select("id", "base", F.array_sort(F.concat("base", free)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
                        ",")
