"""Near copies, benchmark items and mixing against brute force; all texts are made up."""

import random
from collections import Counter

import pytest

from eventide.llm.common import components
from eventide.llm.leaks import benchmark_leaks, drop_leaks
from eventide.llm.mixing import mix, mixing_plan
from eventide.llm.near_copies import drop_near_copies, near_copies

DOCS = "doc_id long, text string, n int, component_id string"


def words(rng, n):
    return [rng.choice("abcdefghij") + str(rng.randint(0, 999)) for _ in range(n)]


def shingle_set(text, size=5):
    w = (text or "").lower().split()
    return {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()


def brute_groups(rows, percent):
    parent = {i: i for i, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    sets = [(i, shingle_set(t)) for i, t in rows]
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                parent[high] = low
    return {i: find(i) for i in parent}


def near_rows():
    rng = random.Random(5)
    base, rows = words(rng, 200), [(0, None), (1, ""), (2, " \t"), (3, "One two"), (4, "one  TWO"), (5, "one two three")]
    for i in range(10, 70):
        w = list(base)
        for _ in range(rng.randint(0, 8)):
            w[rng.randrange(len(w))] = "changed"
        rows.append((i, " ".join(w)))
    return rows + [(i, " ".join(words(rng, 50))) for i in range(70, 90)] + [(90, "x " * 30000), (91, "x " * 30000)]


def test_near_copies_match_brute_force(spark):
    rows = near_rows()
    df = spark.createDataFrame([(*r, 1, "extra") for r in rows] + [(None, "one two", 1, "extra")], DOCS)
    got = {r.doc_id: r for r in near_copies(df, 85).collect()}
    assert {i: r.component_id for i, r in got.items()} == brute_groups(rows, 85)
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(shingle_set(t)) for i, t in rows}
    kept = drop_near_copies(df, 85)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in got.values()} | {None}


def test_large_groups_are_cut_into_tiles_without_loss(spark, monkeypatch):
    from eventide.llm import near_copies as module
    monkeypatch.setattr(module, "BUCKET_ROWS", 8)
    monkeypatch.setattr(module, "CLUSTER_SHINGLES", 2000)
    rows = near_rows()
    df = spark.createDataFrame([(*r, 1, "extra") for r in rows], DOCS)
    assert {r.doc_id: r.component_id for r in near_copies(df, 85).collect()} == brute_groups(rows, 85)


def test_components_of_long_paths(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.id: r.component for r in components(edges).collect()}
    assert got == {k: 0 for k in range(1, 41)} | {101: 100}


QUESTION = "Anna has 12 apples and gives Boris 5 apples , so how many apples does Anna keep after that ?"


@pytest.mark.parametrize("text,found,exact", [
    (QUESTION, True, True),
    ("Before it. " + QUESTION.replace("Anna", "Clara").replace("12", "31").replace("5", "8") + " And after it.", True, False),
    ("So Anna has 12 apples and gives Boris 5 apples , so how many apples does Clara keep after that ?", False, None),
    ("Nothing of the kind stands here , only other words that say other things .", False, None),
    ("", False, None), (None, False, None)])
def test_questions_with_exchanged_values_are_found(spark, text, found, exact):
    docs = spark.createDataFrame([(1, text, 2, "extra"), (None, QUESTION, 2, "extra")], DOCS)
    bench = spark.createDataFrame([(7, "Then , " + QUESTION), (8, "too short"), (9, None), (None, QUESTION)], "item_id long, text string")
    rows = benchmark_leaks(docs, bench).collect()
    assert [(r.doc_id, r.item_id, r.exact) for r in rows] == ([(1, 7, exact)] if found else [])
    assert drop_leaks(docs, bench).count() == 2 - found


PLAIN = " ".join(f"{a}{b}" for a in "bcdfgh" for b in ("all", "ell", "ill", "oll", "ull"))


@pytest.mark.parametrize("item,text,exact", [
    (PLAIN, PLAIN.replace("dall", "added dall"), True),
    (PLAIN, PLAIN.replace("dull ", ""), True),
    (PLAIN, PLAIN.replace("dall", "one two three four five six dall"), True),
    ("Then , " + QUESTION, "Then , " + QUESTION.replace("Anna", "Mary Ann").replace("Boris", "Carl"), False),
    ("Then , " + QUESTION, "Then , " + QUESTION.replace("12", "1 200"), False)])
def test_items_with_added_and_dropped_words_are_found(spark, item, text, exact):
    docs = spark.createDataFrame([(1, "before " * 70 + text + " after" * 70, 2, "extra")], DOCS)
    rows = benchmark_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.exact) for r in rows] == [(1, 7, exact)] and 0.5 <= rows[0].coverage < 1


def test_items_without_templates_are_found_by_their_words(spark):
    items = ["2 3 5 7 11 13 17", "Who rules ?", "so Anna Boris Clara Dora", "Why", "2 3 5 7 11 13 19"]
    texts = ["Why not ? Series 2 3 5 7 11 13 17 19", "they ask who rules ? and who rules ?", "so Anna Boris Clara Dora", "2 3 5 7 11 13", "who", "rules ?"]
    docs = spark.createDataFrame([(i, t, 2, "extra") for i, t in enumerate(texts)], DOCS).coalesce(1)
    rows = benchmark_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage, r.exact) for r in rows) == [(0, 0, 1, True), (0, 3, 1, True), (1, 1, 1, True), (2, 2, 1, True)]


def test_short_items_remove_only_copies_of_themselves(spark):
    items = ["the", "Who rules ?", "2019", None, "", "at the end of the"]
    texts = ["the end of 2019", "The", "so\nwho  RULES ?\r\nthey", "who rules ? they do", "at the end of the day", None, "", "x\n2019"]
    docs = spark.createDataFrame([(i, t, 2, "extra") for i, t in enumerate(texts)] + [(None, "the", 2, "extra")], DOCS)
    kept = drop_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [0, 3, 4, 5, 6] and kept.count() == 6


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randint(1, 300)), rng.choice(["b", "a", "é", None, "big", "big", "big"])) for i in range(600)]
    rows += [(1000, None, "a"), (1001, "", "empty"), (None, "x y", "b"), rows[0]]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing_plan(df).collect()
    assert len(plan) == len(set(rows))
    size, taken, target = Counter(), Counter(), {}
    for r in plan:
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.source_size == sum(len((t or "").split()) for _, t, s in set(rows) if s == r.source) and r.taken <= 2 * r.size
    total = sum(size.values())
    assert abs(sum(target.values()) - 1.5 * total) < 1e-6 * total
    left = {s: w for s, w in zip(["a", "b", "big", "empty", "é", None], [5, 2, 1] * 2)}
    want, rest = {}, 1.5 * total
    while any(rest * w / sum(left.values()) > 2 * size[s] for s, w in left.items()):
        full = [s for s, w in left.items() if rest * w / sum(left.values()) > 2 * size[s]]
        want |= {s: 2 * size[s] for s in full}
        rest, left = rest - sum(2 * size[s] for s in full), {s: w for s, w in left.items() if s not in full}
    want |= {s: rest * w / sum(left.values()) for s, w in left.items()}
    for s in want:
        assert abs(target[s] - want[s]) < 1e-6 * total and abs(taken[s] - target[s]) <= 150, s
    assert sorted(map(str, mixing_plan(df).collect())) == sorted(map(str, plan))
    assert mix(df).count() == sum(r.copies for r in plan)


def test_lengths_keep_their_shares_across_sources(spark):
    # Source a has long documents and weight 5, source c short ones and weight 1; b has both.
    rows = [(i, "w " * n, s) for i, (s, n) in enumerate([("a", 300), ("a", 40), ("b", 300), ("b", 40), ("b", 40), ("c", 40), ("c", 40), ("c", 300)] * 150)]
    plan = mixing_plan(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=1.0, cap=4.0)
    taken, size, target = Counter(), Counter(), {}
    for r in plan.collect():
        taken[r.source, r.size] += r.taken
        size[r.source, r.size] += r.size
        target[r.source] = r.target
    rate = {k: taken[k] / size[k] for k in size}
    assert all(abs(taken[s, 40] + taken[s, 300] - target[s]) <= 300 for s in "abc")
    assert all(rate[s, 40] > 1.05 * rate[s, 300] for s in "abc")  # rates differ within each source
    plain = sum(target[s] * size[s, 40] / (size[s, 40] + size[s, 300]) for s in "abc") / sum(target.values())
    before, after = (sum(c[s, 40] for s in "abc") / sum(c.values()) for c in (size, taken))
    assert abs(after - before) < 0.5 * abs(plain - before)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_copies(none).count() == benchmark_leaks(none, items).count() == mixing_plan(none).count() == mix(none).count() == 0
