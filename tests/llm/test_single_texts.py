"""Tokens, language models, languages, personal data, archives and vectors; all texts are made up."""

import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import language, pair_model, personal_data, token_blocks, web_archive
from eventide.llm.encoder import Encoder, load_tokenizer, tokenizer_json
from eventide.llm.token_counts import token_counts
from eventide.llm.top_scores import top_scores
from eventide.llm.words import word_hashes

ODD = ["", None, " ", "  a", "a   b", "it's 'tis<|endoftext|> x", "a  b", "é 🎉 日本", "long " * 3000, "y" * 5000, "a\n\n b\x0bc"]


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def texts(n=400, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice("ab1.' \n\t\xa0é<|") for _ in range(rng.randint(0, 40))) for _ in range(n)]


def test_words_encode_as_the_library_does(tokenizer):
    rows, library = ODD + texts(), load_tokenizer(tokenizer)
    ids, n = Encoder(tokenizer, most=50).encode(pa.array(rows))
    want = [library.encode(x or "", add_special_tokens=False).ids for x in rows]
    assert n.tolist() == [len(x) for x in want] and ids.tolist() == [i for x in want for i in x]


def test_words_stay_right_while_the_encoder_forgets(tokenizer):
    encoder, library = Encoder(tokenizer, most=200), load_tokenizer(tokenizer)
    for seed in range(20):
        rows = texts(50, seed)
        ids, n = encoder.encode(pa.array(rows))
        want = [library.encode(x, add_special_tokens=False).ids for x in rows]
        assert n.tolist() == [len(x) for x in want] and ids.tolist() == [i for x in want for i in x]


def test_blocks_return_every_range():
    rng = np.random.default_rng(1)
    for n in (0, 1, 128, 129, 1000):
        for ids in (rng.integers(0, 50000, n), rng.integers(0, 2, n) * rng.integers(0, 2**32, n), np.full(n, 2**32 - 1)):
            ids = ids.astype(np.uint32)
            packed = token_blocks.pack(ids)
            assert all((token_blocks.unpack(packed, a, b) == ids[a:b]).all() for a, b in ((0, n), (n // 3, n // 2), (n // 2, n)))


def test_token_files_and_counts(spark, tokenizer, tmp_path):
    rows = [(9 - i if i < 9 else i, x) for i, x in enumerate(ODD + texts(40))] + [(None, "no id"), (5, "again")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    token_blocks.write_token_blocks(df, str(tmp_path / "ids"), tokenizer, 2)
    got = token_blocks.read_token_blocks(spark, str(tmp_path / "ids")).orderBy("start").collect()
    library, at = load_tokenizer(tokenizer), 0
    want = sorted((-1 if i is None else i, np.array(library.encode(x or "", add_special_tokens=False).ids + [2], "<u4").tobytes()) for i, x in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, bytes(r.ids)) for r in got) == want
    assert [r.doc_id or -1 for r in got] == [max(i, -1) or -1 for i, _ in want]
    for r in got:
        assert r.start == at and r.n_tokens == len(r.ids) // 4
        at += r.n_tokens
    counts = token_counts(df, tokenizer, limit=5, chunk=300, overlap=8).collect()
    assert sorted((r.n_bytes, r.n_tokens) for r in counts) == sorted(
        (len((x or "").encode()), len(library.encode(x or "", add_special_tokens=False).ids)) for _, x in rows)
    assert all(r.over_limit == (r.n_tokens > 5) for r in counts)


def test_word_hashes_follow_words(monkeypatch):
    from eventide.llm import words
    rows = ["A b", None, "a\x0bB c", "", "x" * 100 + " b"]
    hashes, bounds = word_hashes(pa.array(rows))
    assert np.diff(bounds).tolist() == [2, 0, 3, 0, 2] and len(set(hashes.tolist())) == 4
    monkeypatch.setattr(words, "BLOCK", 8)
    cut, _ = word_hashes(pa.array(rows))
    assert (cut[:5] == hashes[:5]).all() and cut[6] == hashes[6]


def test_pair_model_adds_up_and_beats_word_counts(spark, tmp_path):
    rng = random.Random(3)
    follow = {w: rng.sample(range(50), 3) for w in range(50)}

    def text():
        w, out = rng.randrange(50), []
        for _ in range(60):
            w = rng.choice(follow[w])
            out.append(f"w{w}")
        return " ".join(out)

    df = spark.createDataFrame([(i, text()) for i in range(200)] + [(900, None), (None, "Unseen w1")], "doc_id long, text string")
    out = F.col("doc_id") % 5 == 1
    model = pair_model.fit(df.where(~F.coalesce(out, F.lit(False))), str(tmp_path))
    rows = pair_model.scored(df, model, out).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == 202 and sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)
    names = pa.array([" ".join(f"w{k}" for k in range(50)) + " unseen"])
    every = np.append(word_hashes(names)[0] >> np.uint64(16), pair_model.END).astype(np.uint64)
    known = every[model.score(every, every)[1] > 0]
    every = np.append(known, np.uint64(12345))  # and one that stands for all unknown words
    for before in (every[3], np.uint64(pair_model.BEGIN), np.uint64(999)):
        score, _ = model.score(np.full(len(every), before), every)
        assert abs((10**score).sum() - 1) < 1e-6


def test_languages(spark):
    kinds = {"en": "the house and the garden are with that thing", "de": "und das haus ist nicht mit dem garten schön", "fr": "la maison est dans le jardin avec les choses"}
    rng = random.Random(4)
    say = lambda c, n: " ".join(rng.choice(kinds[c].split()) for _ in range(n))
    rows = [(i, say(c, 40), c.upper() + "-XX", f"www.{c}.example") for i in range(60) for c in kinds]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string")
    model = language.text_model(labelled.select("text", language.declared_code(F.col("declared")).alias("code")))
    odd = [(1000, say("de", 30), "en", None), (1001, None, "fr", None), (1002, "", None, "www.de.example"), (1003, "qxz#qxj " * 40, None, None), (1004, None, None, None)]
    got = {r.doc_id: r for r in language.identify(labelled.union(spark.createDataFrame(odd, labelled.schema)), model).where("doc_id >= 1000").collect()}
    assert [got[i].language for i in range(1000, 1005)] == ["de", "fr", "und", "und", "und"]
    assert not got[1003].kept and got[1000].kept


def test_texts_without_any_declared_language_are_kept(spark):
    rows = [(1, "some text", None, "h", 5, 6.0), (2, None, None, None, 7, 8.0)]
    records = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string, total int, fits double")
    model = language.text_model(records.select("text", language.declared_code(F.col("declared")).alias("code")))
    got = language.identify(records, model).orderBy("doc_id").collect()
    assert [(r.doc_id, r.total, r.fits, r.language, r.kept) for r in got] == [(1, 5, 6.0, "und", True), (2, 7, 8.0, "und", True)]


@pytest.mark.parametrize("opened", ["<script>", "<!--", "<p", "<a", "<", "</script"])
def test_unclosed_markup_takes_linear_time(opened):
    began = time.monotonic()
    assert web_archive.plain_text("<p>kept</p>" + opened * 1_000_000).startswith("kept")
    assert time.monotonic() - began < 20


def test_dirty_responses_become_records(spark):
    page = "<p>eins</p><p>zwölf</p>"
    plain = b"HTTP/1.1 200 OK\ncontent-type: text/html;\n charset=iso-8859-1\nContent-Type: text/plain\n\n" + page.encode("latin-1")
    packed = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nContent-Type: text/plain\r\n\r\n" + zlib.compress(b"abc " * 9999, wbits=31)[:60]
    marked = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + page.encode("utf-16")
    rows = [(1, plain, None), (2, packed, "length"), (3, packed, None), (4, marked, None), (5, b"HTTP/1.1 20", "disconnect"), (6, None, None)]
    responses = spark.createDataFrame([(i, "http://a.example/", "192.0.2.1", bytearray(r) if r is not None else None, t) for i, r, t in rows],
                                      "response_id long, target_uri string, ip_address string, response binary, truncated string")
    records = web_archive.derived_records(web_archive.response_records(responses.withColumn("fetch_time", F.lit(None).cast("timestamp"))).coalesce(1)).collect()
    texts = [r.content if r.problem is None else "problem" for r in records if r.record_type != "metadata"]
    assert texts[0] == texts[3] == "eins\nzwölf" and texts[1].startswith("abc abc") and texts[2] == "problem" and texts[4:] == ["", ""]


FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def possible(kind, value):
    d = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        return 13 <= len(d) <= 19 and sum(x if k % 2 == 0 else sum(divmod(2 * x, 10)) for k, x in enumerate(reversed(d))) % 10 == 0
    return kind == "email" or 9 <= len(d) <= 15


def test_personal_data(spark):
    rng = random.Random(3)
    parts = ["a", ".", "@", "b.c", "1", "255", "256.", "4539578763621486", " ", "-", "+1", "(", "555)", "🎉", "\n", "_"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))) for i in range(1000)]
    rows += [(2000 + i, f"call tel: +1 (456) 555-21{i}") for i in range(10, 30)] + [(3000, "call tel: 0456/555219 now"), (3001, None), (3002, "1 " * 5000)]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r[0]: (r[1], r[2]) for r in found.select("doc_id", *(personal_data.span_text(F.col(c)) for c in ("base", "spans"))).collect()}
    want = {i: ",".join(f"{k}:{m.start()}:{m.end()}" for k, form in FORMS.items() for m in re.finditer(form, t or "") if possible(k, m[0])) for i, t in rows}
    assert {i: b for i, (b, _) in got.items()} == want
    assert got[3000] == ("", "phone:10:21")


def test_identifiers_of_several_groups_are_whole(spark):
    rows = [(i, f"call tel: +1 (456) 555-21{i}") for i in range(10, 30)]  # all numbers are made up
    rows += [(100, "tel: 0456 555 219 now"), (101, "tel: DE89 3704 0044 0532 0130 00, 12 times"), (102, "tel: 0456 555 10.0.0.1 7"), (103, "tel: 0456  555")]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 100")
    assert {r[0]: r[1] for r in found.select("doc_id", personal_data.span_text(F.col("spans"))).collect()} == {
        100: "phone:5:17", 101: "phone:5:33", 102: "ip:14:22,phone:5:13", 103: "phone:5:9"}


def test_parts_of_known_values_do_not_count_against_their_pattern(spark):
    cards = [c for c in (f"{4000 + k} 5787 6362 {k % 10}486" for k in range(200)) if possible("card", c)][:10]  # all numbers are made up
    rows = [(i, f"card: {c}.") for i, c in enumerate(cards)] + [(i, f"call ( +1 ( {i}56 ) 555 2110 )") for i in range(10, 20)]
    rows += [(100 + i, f"card: X{i}-34") for i in range(2)] + [(200 + i, f"call ( Y{i}-34 )") for i in range(2)]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 100")
    assert {r[0]: r[1] for r in found.select("doc_id", personal_data.span_text(F.col("spans"))).collect()} == {
        100 + i: "card:6:11" for i in range(2)} | {200 + i: "phone:7:12" for i in range(2)}


def test_patterns_do_not_prove_themselves(spark):
    rows = [(i, f"ask {w} to +1 (456) 555-21{i} today") for i, w in zip(range(10, 30), "abcdefghijklmnopqrst")]  # all numbers are made up
    rows += [(100 + i, f"from {1900 + i} to {1950 + i} only") for i in range(26)]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 100")
    assert all(r.spans == [] for r in found.collect())


def test_discovered_values_lead_to_new_patterns(spark):
    rows = [(i, f"my tel: +1 (456) 555-2{i}") for i in range(100, 400)]  # all numbers are made up
    rows += [(1000 + i, f"her tel: 0456/55{i} and then dial 0456/55{i}") for i in range(8)] + [(2000, "dial 0999/1234 soon"), (2001, "see 0999/1234 soon")]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 1000")
    got = {r[0]: r[1] for r in found.select("doc_id", personal_data.span_text(F.col("spans"))).collect()}
    assert got == {1000 + i: "phone:9:17,phone:32:40" for i in range(8)} | {2000: "phone:5:14", 2001: ""}


def test_archive_records_refer_to_their_response(spark):
    page = "<html><head><title>T</title><script>no()</script></head><body><p>One &amp; two</p><p>é</p></body></html>".encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Encoding: gzip\r\nX-Kept: yes\r\n\r\n" + zlib.compress(page, wbits=31)
    source = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/", "WARC-Date": "2026-05-04T00:00:00Z"}
    good = web_archive.write_record(source, http)
    rows = web_archive.derived_records(spark.createDataFrame([(good,), (None,), (good[:-30],), (b"junk",)], "record binary")).collect()
    meta, text = rows[:2]
    assert text.content == "T\nOne & two\né" and "http-header-X-Kept: yes" in meta.content and text.record_id in meta.content
    for r in (meta, text):
        fields, block = web_archive.parse_record(bytes(r.record))
        assert fields["warc-refers-to"] == "<urn:uuid:1>" and block.decode() == r.content and fields["warc-block-digest"] == web_archive.digest(block)
    assert len(rows) == 5 and all(r.problem and r.record is None for r in rows[2:])


def test_top_scores_match_brute_force(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(size=(300, 6)), 1)
    x[100:200] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1050, []), (1100, [float("nan")] * 6), (1150, [None] * 6), (None, x[0].tolist()), (1200, [1.0])]
    got = top_scores(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    whole, want = np.floor(x * 256).astype(np.int64), []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)]
    assert [tuple(r) for r in got] == want


def test_repeated_vectors_leave_room_for_others(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [9.0, 0.0])] * 8 + [(k, [10.0 - k, 0.0]) for k in range(2, 9)] + [(2, [8.0, 5.0])] * 8
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    got = top_scores(vectors, F.col("vec_id") == 0, scale=1.0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 9), (2, 8), (3, 7), (4, 6), (5, 5)]


def test_gzip_bodies_are_unpacked_whole():
    one, two = (zlib.compress(x, wbits=31) for x in (b"first ", b"second"))
    gzip = {"content-encoding": "gzip"}
    assert web_archive.body(gzip, one + two) == b"first second" and web_archive.body(gzip, one + b"\0\0") == b"first "
    for short in (one[:-9], one + two[:-9], one + two[:1]):  # cut short for the test
        with pytest.raises(ValueError):
            web_archive.body(gzip, short)


def test_declared_codes_of_three_letters(spark):
    said = {"en-GB": "en", "eng": "en", "GER-de": "de", "deu": "de", "ceb": "ceb", "und": None, "english": None, "": None, None: None}
    rows = spark.createDataFrame(list(said.items()), "declared string, code string")
    assert all(r[0] == r[1] for r in rows.select("code", language.declared_code(F.col("declared"))).collect())
