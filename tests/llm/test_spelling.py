"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from keelson.llm import spelling
from keelson.session import work_dir


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:n] + long[n + 1:] == short for n in range(len(long)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {word: [] for word in counts}
    for a, b in itertools.combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= spelling.FORM_RATIO * counts[word]:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("cell_words", [32_768, 40])
def test_variants_equal_all_pairs(spark, monkeypatch, cell_words):
    """Also when the words lie in many cells; with anagrams, long words and chains of forms."""
    work_dir(spark)
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    draw = random.Random(11)
    counts = {}
    for _ in range(60):
        word = "".join(draw.choice("abcdéÿz") for _ in range(draw.randint(8, 12)))
        counts[word] = draw.choice([2, 30, 400])
        for _ in range(6):
            place, letter = draw.randrange(len(word)), draw.choice("abcx")
            word = word[:place] + draw.choice(["", letter, letter + word[place]]) + word[place + 1:]
            counts.setdefault(word, draw.choice([2, 3, 25]))
    counts |= {"kkkkkkkk": 1000, "kkkkkkkl": 100, "kkkkkkll": 10, "z" * 20_000: 2, "z" * 20_001: 20}
    counts = {word: n for word, n in counts.items() if len(word) >= spelling.LEAST_LETTERS}
    noise = [(None, 50), ("short", 50), ("once" * 2, 1), ("wörter7", 9), ("", 3)]
    words = spark.createDataFrame([*counts.items(), *noise], "word string, n int").select(
        F.explode(F.array_repeat("word", F.col("n"))).alias("word"), F.col("n").alias("root"))
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(words).collect()}
    assert found == expected(counts)
    assert found["kkkkkkll"][1] == "kkkkkkkk"


def test_letter_runs(spark):
    texts = spark.createDataFrame([("Don't ÀB cœur-Été\n3x",), (None,), ("",), ("1 2",)], "text string")
    assert [r[0] for r in texts.select(spelling.letter_runs(F.col("text"))).collect()] == [
        ["don", "t", "Àb", "c", "ur", "Été", "x"], [], [], []]


def test_no_words(spark):
    work_dir(spark)
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
