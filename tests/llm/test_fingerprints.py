"""Fingerprint groups against a comparison of all pairs, on small texts made up for the tests."""

import random

import pytest
import xxhash

from eventide.llm import fingerprints
from eventide.llm.fingerprints import fingerprint, near_fingerprints


def by_hand(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(marks):
    """Smallest id reachable from each id."""
    first = {}
    for i in sorted(marks):
        queue = [i] if i not in first else []
        while queue:
            x = queue.pop()
            first[x] = i
            queue += [y for y in marks if y not in first and y not in queue and (marks[x] ^ marks[y]).bit_count() <= 2]
    return first


def texts():
    rng = random.Random(3)
    vocabulary = [f"word{i}" for i in range(300)]
    out = [None, "", " \n\t", "One", "one TWO", "one two three", "é É ß", "x " * 200_000]
    for _ in range(60):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(100, 1500))]
        out.append(" ".join(words))
        for _ in range(rng.randrange(8)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            out.append("  ".join(words).title())
    return out


@pytest.mark.parametrize("common_half", [fingerprints.COMMON_HALF, 1])
def test_groups_equal_all_pairs(spark, common_half):
    rows = [(3 * i + 1, t, "x") for i, t in enumerate(texts())]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows + [(None, "one", "y")], "doc_id long, text string, mark string")
    got = {r.doc_id: r for r in near_fingerprints(docs, common_half).collect()}
    marks = {i: by_hand(t) for i, t, _ in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == marks
    assert all(len(r.fingerprint) == 16 for r in got.values())
    want = groups(marks)
    assert len(set(want.values())) < len(set(marks.values()))
    assert {i: r.component_id for i, r in got.items()} == want


def test_any_two_bits_are_found_under_common_halves(spark, monkeypatch):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    marks = {i: centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for i in range(400)}
    marks |= {i: rng.getrandbits(64) for i in range(400, 500)}
    # Each text stands for a given fingerprint.
    docs = spark.createDataFrame([(i, str(m)) for i, m in marks.items()], "doc_id long, text string")
    monkeypatch.setattr(fingerprints, "_fingerprints", fingerprints_of_numbers)
    got = near_fingerprints(docs, common_half=20)
    assert {r.doc_id: r.component_id for r in got.collect()} == groups(marks)


def fingerprints_of_numbers(batches):
    import numpy as np
    import pyarrow as pa
    for batch in batches:
        marks = np.array([int(t) for t in batch["text"].to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks.view(np.int64))], ["doc_id", "mark"])


def test_no_rows(spark):
    assert near_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    text = " ".join(str(i * i % 97) for i in range(1000))
    whole = fingerprint(text.encode())
    monkeypatch.setattr(fingerprints, "BLOCK", 7)
    assert fingerprint(text.encode()) == whole == by_hand(text)
