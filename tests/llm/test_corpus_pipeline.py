"""The whole pipeline over a small corpus made up for the test."""

import random

import pytest

from eventide.llm.encoder import load_tokenizer
from eventide.llm.queries import byte_level_tokenizer

pipeline = pytest.importorskip("corpus_pipeline")

WORDS = {"en": "the house and garden are with that thing when they were here", "fr": "la maison est dans le jardin avec les choses quand ils"}


def corpus(declared):
    rng = random.Random(9)
    say = lambda code, n: " ".join(rng.choice(WORDS[code].split()) + rng.choice(["", "", "s", "er"]) for _ in range(n))
    rows = [(i, say(code, 60), code, f"s{i % 3}") for i, code in enumerate(["en", "fr"] * 40)]
    item = " ".join(f"w{a}ord{b}x" for a in "abcde" for b in "abcd")
    rows += [(100, rows[0][1], "en", "s0"), (101, f"{rows[2][1]} {item}", "en", "s1"), (102, None, "en", None), (103, "", None, "s2")]
    return [(i, t, c if declared else None, s, len(t or "")) for i, t, c, s in rows], [(1, item), (2, "the"), (3, None)]


@pytest.mark.parametrize("declared", [True, False])
def test_clean_documents_go_through(spark, tmp_path, declared):
    rows, items = corpus(declared)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    clean = set(range(80))
    assert [len(clean - ids) for ids in kept.values()] == [0, 0, 0]
    assert 100 in kept["known language"] and 100 not in kept["one of each near-copy group"]
    assert 101 in kept["one of each near-copy group"] and 101 not in kept["without benchmark items"]

    packed = pipeline.run(spark, str(tmp_path)).collect()
    library, text = load_tokenizer(byte_level_tokenizer()), {r[0]: r[1] or "" for r in rows}
    assert packed and {r.doc_id for r in packed} <= kept["without benchmark items"]
    assert all(r.n_tokens == len(library.encode(text[r.doc_id], add_special_tokens=False).ids) + 1 for r in packed)
