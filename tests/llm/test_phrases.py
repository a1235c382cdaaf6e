"""Phrase mining against plain counting, on texts made up for these tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from routewise.llm import phrases

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, least, top):
    found, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(A_TO_Z)):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            found[lang or "und"].update(tuple(own[i : i + k]) for k in range(1, 5) for i in range(len(own) - k + 1))
    out = []
    for lang, counts in found.items():
        chosen = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        covered = {p[i : i + m] for p, a in chosen.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if 100 * a >= 80 * counts[p[i : i + m]]}
        scored = []
        for p in chosen.keys() - covered:
            score, k = min((2_000_000 * counts[p] // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -counts[p], " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Random words with set phrases among them, separators of all kinds, nulls, repeated rows and a very long text."""
    chance = np.random.default_rng(7)
    sayings = ["New York city hall", "as soon as", "to be. Or not", "é à b", "x\ty", "one  two   three", "aa aa aa aa aa"]
    texts = [" ".join(sayings[n] if n < len(sayings) else f"w{n % 40}" for n in chance.integers(0, 90, size)) for size in [60] * 150 + [30_000]]
    found = [(t, ("en", "fr", None, "und")[i % 4]) for i, t in enumerate(texts)]
    return [*found, *found[:20], (None, "en"), ("", None), (" .\n, ", "de"), ("only", "de")]


@pytest.mark.parametrize("sample", [0.1, 0.0, 1.0])
def test_collocations(spark, monkeypatch, rows, sample):
    """The sample decides how many passes are made, not what they find."""
    mine = phrases.frequent_phrases
    monkeypatch.setattr(phrases, "frequent_phrases", lambda texts, least: mine(texts, least, sample))
    documents = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, size int, phrase int").repartition(3)
    got = phrases.collocations(documents, least=12, top=100).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, 12, 100)
    assert {r.lang for r in got} == {"en", "fr", "und"}


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
