"""How far the word use of sources departs from each other, and the terms that set each source apart.

1. Texts are counted by term, where a term is a 64-bit digest. Only digests and counts are
   shuffled. A language keeps the terms that enough of its documents hold.
2. The smallest and the greatest text of each digest show whether two terms share it. Terms
   of such digests are counted anew under digests that are cut from their texts.
3. Each kept term comes with its counts in all sources, so that blocks of terms are
   compared for all pairs of sources at once and only sums leave a task.
4. Texts are joined back for the terms in the result.

A term is a run of letters A to Z and characters beyond ASCII; only A to Z are folded. A
source's rate of a term is ``1 + floor(10**9 * (count + 1) / (all + terms))`` in whole
numbers, and a rate ``p`` departs from a rate ``q`` by ``floor((p - q)**2 / q)``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import map_texts, stored
from eventide.llm.words import numbered_words

LEAST_DOCUMENTS, MOST_TERMS = 3, 200
#: Rates, in ``SCALE`` parts of all terms.
SCALE_DIGITS = 9
#: Rates compared at a time: terms times sources.
BLOCK = 1 << 18
#: Bytes of counts and terms that a task holds before it sums them up, and rows that it hands back at a time. Texts are not held.
HELD, HANDED_BACK = 24 << 20, 1 << 16

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32


def _digests(terms: pa.Array, bits: int) -> np.ndarray:
    _, ends, data = terms.buffers()
    ends = np.frombuffer(ends, np.int64)[terms.offset:terms.offset + len(terms) + 1].tolist()
    data = memoryview(data)
    found = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b]) for a, b in pairwise(ends)), np.uint64, len(terms))
    return (found >> np.uint64(64 - bits)).view(np.int64)


def _summed(key: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each key once, and the sums of its counts."""
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return key[first], *(np.add.reduceat(c[order], first, dtype=np.int64) for c in counts)


def _count(bits: int, with_text: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Occurrences and documents of each term in each language and source."""
    def summed(held, places):
        keys, ns, in_docs, lists = zip(*held)
        held.clear()
        known = pa.concat_arrays(lists).dictionary_encode()
        numbers, known = np.split(known.indices.to_numpy(), np.cumsum([len(x) for x in lists])[:-1]), known.dictionary
        keys = [key // len(number) * len(known) + number[key % len(number)] for key, number in zip(keys, numbers)]
        key, n, docs = _summed(*map(np.concatenate, (keys, ns, in_docs)))
        del keys, ns, in_docs, lists, numbers
        digests = _digests(known, bits)
        langs, sources = map(pa.array, zip(*places))
        for at in range(0, len(key), HANDED_BACK):
            part = slice(at, at + HANDED_BACK)
            place, term = np.divmod(key[part], len(known))
            columns = [langs.take(pa.array(place)), sources.take(pa.array(place)), pa.array(digests[term]), pa.array(n[part]), pa.array(docs[part])]
            names = ["lang", "source", "digest", "n", "docs"]
            if with_text:
                columns.append(known.take(pa.array(term)).cast(pa.binary()).cast(pa.string()))
                names.append("term")
            yield pa.RecordBatch.from_arrays(columns, names)

    def run(batches):
        places, held = {}, []
        for batch in batches:
            terms, at, known = numbered_words(batch["text"], _LETTERS, _FOLDED)
            if len(terms) == 0:
                continue
            place = np.array([places.setdefault(p, len(places)) for p in zip(batch["lang"].to_pylist(), batch["source"].to_pylist())])
            in_doc, n = np.unique(np.repeat(np.arange(batch.num_rows), np.diff(at)) * len(known) + terms, return_counts=True)
            doc, term = np.divmod(in_doc, len(known))
            key, *counts = _summed(place[doc] * len(known) + term, n, np.ones(len(n), np.int32))
            held.append((key, *(c.astype(np.int32) for c in counts), known))
            if sum(x.nbytes for h in held for x in h) >= HELD:
                yield from summed(held, places)
        if held:
            yield from summed(held, places)
    return run


COUNTED = "lang string, source string, digest long, n long, docs long"


def _texts(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each term and its digest."""
    def named(held):
        known = pa.concat_arrays(held).unique()
        held.clear()
        for at in range(0, len(known), HANDED_BACK):
            part = known.slice(at, HANDED_BACK)
            yield pa.RecordBatch.from_arrays([pa.array(_digests(part, bits)), part.cast(pa.binary()).cast(pa.string())], ["digest", "term"])

    def run(batches):
        held = []
        for batch in batches:
            held.append(numbered_words(batch["text"], _LETTERS, _FOLDED)[2])
            if sum(x.nbytes for x in held) >= HELD:
                yield from named(held)
        if held:
            yield from named(held)
    return run


def rates(count: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """``1 + floor(10**9 * (count + 1) / size)`` without overflow: long division, three digits at a time."""
    whole, rest = np.divmod(count + 1, size)
    for _ in range(SCALE_DIGITS // 3):
        digits, rest = np.divmod(rest * 1000, size)
        whole = whole * 1000 + digits
    return whole + 1


def _compare(sizes: dict[str, dict[str | None, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Departures of each source from each other, summed over the terms of a task, and of each term from its language.

    ``sizes`` has for each language the occurrences in each source plus the number of
    terms, and under None the same for the whole language.
    """
    def run(batches):
        sums = {lang: np.zeros((len(of) - 1,) * 2, np.int64) for lang, of in sizes.items()}
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for lang in set(langs):
                rows = batch.filter(pa.array([x == lang for x in langs]))
                names = [s for s in sizes[lang] if s is not None]
                number, size = {s: i for i, s in enumerate(names)}, np.array([sizes[lang][s] for s in names])
                for part in (rows.slice(i, BLOCK // len(names) + 1) for i in range(0, rows.num_rows, BLOCK // len(names) + 1)):
                    held = part["counts"]
                    entries, term = held.flatten(), np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())
                    source = np.array([number[s] for s in entries.field("source").to_pylist()])
                    count = np.zeros((len(held), len(names)), np.int64)
                    count[term, source] = entries.field("n").to_numpy()
                    p = rates(count, size)
                    for i in range(len(names)):
                        sums[lang][i] += ((p[:, i:i + 1] - p) ** 2 // p).sum(0)
                    q = rates(part["n"].to_numpy(), sizes[lang][None])[term]
                    own = p[term, source]
                    more = own > q
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * int(more.sum()), pa.string()), pa.array(names, pa.string()).take(pa.array(source[more])),
                         pa.nulls(int(more.sum()), pa.string()), part["digest"].take(pa.array(term[more])),
                         part["split"].take(pa.array(term[more])), pa.array(((own - q) ** 2 // q)[more])], _COMPARED_NAMES)
        for lang, table in sums.items():
            names = pa.array([s for s in sizes[lang] if s is not None], pa.string())
            i, j = np.nonzero(~np.eye(len(names), dtype=bool))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(i), pa.string()), names.take(pa.array(i)), names.take(pa.array(j)), pa.nulls(len(i), pa.int64()),
                 pa.nulls(len(i), pa.string()), pa.array(table[i, j])], _COMPARED_NAMES)
    return run


COMPARED = "lang string, source string, other string, digest long, split string, value long"
_COMPARED_NAMES = [c.split(" ")[0] for c in COMPARED.split(", ")]


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_terms: int = MOST_TERMS,
                      digest_bits: int = 64) -> DataFrame:
    """Departures between the sources of each language, and the terms that each source uses most above its language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part
    ``pair``, the item is each other source of the language and the value the sum over
    all kept terms. In part ``term``, it is a term with a higher rate than in the language as
    a whole, down to rank ``most_terms``. Higher values rank first, then smaller items.

    Null texts, languages and sources count as empty ones. Rows that repeat an id are documents
    of their own. A language without kept terms has pairs of value 0; a language with one source has none.
    The list of sources and their sizes is held by the driver and every task: the result has a row for
    each pair of them, so it is far smaller than the result.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    texts = stored(map_texts(docs.select("text"), _texts(digest_bits), "digest long, term string").groupBy("digest").agg(
        F.min("term").alias("term"), F.max("term").alias("last")), "term-texts")
    counted = map_texts(docs, _count(digest_bits, False), COUNTED).withColumn("split", F.lit(None).cast("string"))
    shared = stored(texts.where("term != last").select("digest"), "shared-digests")
    if not shared.isEmpty():
        named = map_texts(docs, _count(digest_bits, True), f"{COUNTED}, term string").withColumnRenamed("term", "split")
        counted = counted.join(shared, "digest", "left_anti").select(named.columns).union(
            named.join(shared, "digest", "left_semi").select(named.columns))
    sums = [F.sum(c).alias(c) for c in ("n", "docs")]
    # Dealt by term once, the counts stay where they are for both sums.
    kept = stored(counted.repartition("lang", "digest").groupBy("lang", "source", "digest", "split").agg(*sums).groupBy("lang", "digest", "split").agg(
        *sums, F.collect_list(F.struct("source", "n")).alias("counts")).where(F.col("docs") >= least_documents), "kept-terms")

    sources = docs.select("lang", "source").distinct()
    whole = {r.lang: r for r in kept.groupBy("lang").agg(F.sum("n").alias("n"), F.count("*").alias("terms")).collect()}
    held = kept.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    sizes: dict[str, dict[str | None, int]] = {lang: {None: r.n + r.terms} for lang, r in whole.items()}
    for r in sources.join(held, ["lang", "source"], "left").orderBy("lang", "source").collect():
        if r.lang in whole:
            sizes[r.lang][r.source] = (r.n or 0) + whole[r.lang].terms
    compared = stored(kept.mapInArrow(_compare(sizes), COMPARED), "compared-terms")

    pairs = sources.join(sources.withColumnRenamed("source", "item"), "lang").where("source != item").join(
        compared.where("other is not null").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value")),
        ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    group = Window.partitionBy("lang", "source")
    best = compared.where("other is null").withColumn("place", F.rank().over(group.orderBy(F.desc("value")))).where(F.col("place") <= most_terms)
    best = best.join(texts.select("digest", "term"), "digest").select(
        "lang", "source", F.lit("term").alias("part"), F.coalesce("split", "term").alias("item"), "value")
    ranked = F.row_number().over(group.orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", ranked).union(best.select("*", ranked).where(F.col("rank") <= most_terms))
