"""Departures between sources against plain counting, on small texts made up for the tests."""

import random
import re
import weakref
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import source_terms
from eventide.llm.source_terms import _count, _texts, rates, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_hand(rows, most_terms):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = ["".join(c.lower() if c < "\x80" else c for c in t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        total = sum(groups.values(), Counter())

        def rate(c):
            size = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // size for t in kept}

        p, q = {s: rate(c) for s, c in groups.items()}, rate(total)
        for s in groups:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in groups if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found in ("pair", sorted(pairs, key=lambda x: (x[0], x[1].encode()))), \
                    ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:most_terms]):
                out += [(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


def made_up(n=400):
    rng = random.Random(11)
    words = ["ab", "Ab", "é", "É", "naïve", "x1y", "co-op", "日本", "𝒳", "don't"] + [f"{a}{b}" for a in "abcdefgh" for b in "klmnop"]
    weights = {s: [rng.random() ** 3 for _ in words] for s in ("s1", "s2", "s3", "S1", None)}
    rows = [(" ".join(rng.choices(words, weights[s], k=rng.randrange(40))), lang, s)
            for s, lang in ((rng.choice(list(weights)), rng.choice(["en", "en", "fr", None])) for _ in range(n))]
    return rows + [(None, "en", "silent"), ("", "de", "a"), ("once", "de", "b"), ("alone alone", "it", "only")]


@pytest.mark.parametrize("bits", [64, 4])
def test_equals_plain_counting(spark, bits):
    rows = made_up()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, digest int")
    got = source_divergence(docs, most_terms=5, digest_bits=bits)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == by_hand(rows, 5)


def test_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_rates_are_exact_for_large_counts():
    counts, size = [0, 1, 10**12, 4 * 10**14], 5 * 10**14 + 7
    assert rates(np.array(counts), size).tolist() == [1 + 10**9 * (c + 1) // size for c in counts]


@pytest.mark.parametrize("counted", [_texts(64), _count(64, False)])
def test_long_columns_of_text_are_not_held(counted):
    rows = pa.record_batch({"text": ["some words of a long text " * 400] * 200, "lang": ["en"] * 200, "source": ["a"] * 200})
    given = []

    def batches():
        for _ in range(12):  # 25 MB in all, of which no more than a batch may be there at a time
            made = pa.record_batch({"text": pa.array(rows["text"].to_pylist()), "lang": rows["lang"], "source": rows["source"]})
            given.append(weakref.ref(made))
            yield made
            del made
            assert sum(r() is not None for r in given) <= 1

    found = pa.Table.from_batches(counted(batches()))
    assert found.num_rows == 6
    if "n" in found.column_names:
        assert sorted(found["n"].to_pylist()) == [12 * 200 * 400] * 6 and found["docs"].to_pylist() == [12 * 200] * 6


def test_counts_are_summed_over_parts(monkeypatch):
    """The same counts, however many are held at a time."""
    words = [f"{a}{b}" for a in "abcdef" for b in "klmnop"]
    rng = random.Random(3)
    batches = [pa.record_batch({"text": [" ".join(rng.choices(words, k=30)) for _ in range(20)], "lang": ["en", "fr"] * 10,
                                "source": rng.choices("xyz", k=20)}) for _ in range(9)]

    def total():
        out = Counter()
        for r in pa.Table.from_batches(_count(64, True)(iter(batches))).to_pylist():
            out[r["lang"], r["source"], r["term"], r["digest"], "n"] += r["n"]
            out[r["lang"], r["source"], r["term"], r["digest"], "docs"] += r["docs"]
        return out

    whole = total()
    monkeypatch.setattr(source_terms, "HELD", 8000)
    monkeypatch.setattr(source_terms, "HANDED_BACK", 7)
    assert total() == whole and sum(n for (*_, kind), n in whole.items() if kind == "n") == 9 * 20 * 30
