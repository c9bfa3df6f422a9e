"""Repeated stretches against a search of every lag at every place, on small texts made up for the tests."""

import random
from fractions import Fraction

import numpy as np

from eventide.llm.queries import repeated_stretch_report
from eventide.llm.repeats import frequent_segments, repeated_stretches, runs_of


def smallest_period(words):
    return next(q for q in range(1, len(words) + 1) if all(a == b for a, b in zip(words, words[q:])))


def all_runs(words):
    """Every stretch that repeats with its smallest period and that no neighbouring word continues."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(24, 3 * q) and smallest_period(words[i:j + q]) == q:
                found.append((i, j - i + q, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_text(rng):
    words = []
    while len(words) < rng.randrange(400):
        part = [rng.choice("abcdefghij"[:rng.randrange(1, 11)]) for _ in range(rng.randrange(1, 20))]
        words += (part * rng.randrange(1, 12))[:rng.randrange(1, 150)]
        words += [f"w{rng.randrange(1000)}" for _ in range(rng.randrange(4))]
    return words


def test_runs_equal_a_full_search(spark):
    rng = random.Random(7)
    texts = [periodic_text(rng) for _ in range(300)]
    docs = spark.createDataFrame([(i, " \t".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in repeated_stretches(docs).collect()}
    assert sum(len(r.runs) for r in rows.values()) > 300
    for i, words in enumerate(texts):
        runs = all_runs(words)
        assert [tuple(r) for r in rows[i].runs] == runs
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert rows[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (rows[i].strongest and tuple(rows[i].strongest)) == best


def test_odd_texts(spark):
    texts = [None, "", " \n", "one", "A a " * 12, "é " * 24, "a " * 23, "x\u00a0y " * 30]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "b " * 30, "x"), (4, "c", "x")],
                                 "doc_id long, text string, runs string")
    rows = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in repeated_stretches(docs).collect()]
    assert rows == [(0, [], ""), (1, [], ""), (2, [], ""), (3, [], "one"), (4, [(0, 24, 2)], "A a"), (5, [(0, 24, 1)], "é"),
                    (6, [], "a " * 22 + "a"), (7, [(0, 30, 1)], "x\u00a0y"), (None, [(0, 30, 1)], "b"), (4, [], "c")]
    assert repeated_stretches(docs.limit(0)).count() == 0


def test_report_counts_and_names_the_strongest(spark):
    docs = spark.createDataFrame([(1, "a b c " * 9 + "x " * 25), (2, None)], "doc_id long, text string")
    first, second = sorted(repeated_stretch_report(docs).collect())
    assert tuple(first)[:6] == (1, 2, 27, 25, 1, 25000)
    assert tuple(second)[:6] == (2, 0, None, None, None, None) and second.runs_sha256 and second.collapsed_sha256


def test_a_very_long_text_takes_seconds():
    rng = np.random.default_rng(1)
    words = np.concatenate([rng.integers(0, 500, 1_000_000), np.tile(np.arange(20_000), 4), rng.integers(0, 500, 1_000_000)])
    (start, end), = frequent_segments(words, np.array([0, len(words)]))
    assert [(start + s, n, q) for s, n, q in runs_of(words[start:end])] == [(1_000_000, 80_000, 20_000)]
