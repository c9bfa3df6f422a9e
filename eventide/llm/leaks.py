"""Benchmark items found in documents, also where numbers, names or units were exchanged.

Every word becomes itself in small letters, or a placeholder: a number (any word with a
digit), a unit (after a number) or a name (a capital inside a sentence). Runs of five
such words, templates, are hash-joined between benchmark and documents. Added and dropped
words shift what follows, so the templates found in one stretch of a document are put in
order first. What stood in the placeholders is then compared: an item is found where at
least half of its templates follow each other and each of its values was always exchanged
for the same one. Items without any template, such as short questions, series of numbers
and lists of names, are found by all their words as they stand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import map_texts, stored
from eventide.llm.words import hash_spans, mix, shingles, slices, utf8, word_hashes, word_spans

WINDOW = 5
#: A template of fewer plain words says too little.
PLAIN = 3
#: Items of fewer words also stand in texts that have nothing to do with them.
SHORT = 8
#: Units of measure and money, as they follow a number.
UNITS = """mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms pound pounds
ounce ounces ton tons ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days
week weeks month months year years cent cents dollar dollars euro euros percent degree degrees volt volts watt watts
metre metres meter meters kilometre kilometres kilometer kilometers""".split()
#: What a template of the document without a counterpart takes from a sequence that goes on after it.
GAP = 0.25
#: Bits of the hash that the fixed-size filter of benchmark templates looks at.
FILTER_BITS = 22

_UNIT_HASHES = np.sort(word_hashes(pa.array([" ".join(UNITS)]))[0])
_NUMBER, _UNIT, _NAME = np.arange(1, 4, dtype=np.uint64)
_DIGITS = np.isin(np.arange(256), np.arange(48, 58))
_ENDS = np.isin(np.arange(256), list(b".!?:;\""))


def templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run of ``WINDOW`` words with enough plain ones: text, place of its first word, hash, values.

    Values are the hashes of the words that placeholders stand for, and 0 for plain words. They
    are even, but odd at either end where the value goes on outside the run.
    """
    data, bounds = utf8(texts)
    start, end = word_spans(data, bounds)
    if len(start) < WINDOW:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros((0, WINDOW), np.uint64))
    words = hash_spans(data, start, end)
    number = np.add.reduceat(_DIGITS[data].astype(np.uint32), start) > 0
    of = np.searchsorted(bounds, start, "right") - 1
    opens = np.concatenate([[True], (of[1:] != of[:-1]) | _ENDS[data[end[:-1] - 1]] | (data[start[1:] - 1] == 10)])
    name = (data[start] >= 65) & (data[start] <= 90) & ~opens & ~number
    unit = np.zeros(len(words), bool)
    after = np.flatnonzero(number[:-1] & (of[1:] == of[:-1])) + 1
    unit[after] = np.isin(words[after], _UNIT_HASHES)
    codes = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], words)
    slot = number | unit | name
    hashes = shingles(codes, WINDOW)
    filled = np.lib.stride_tricks.sliding_window_view(slot, WINDOW)
    good = np.flatnonzero((of[WINDOW - 1:] == of[:len(hashes)]) & (filled.sum(1) <= WINDOW - PLAIN))
    values = np.lib.stride_tricks.sliding_window_view(np.where(slot, words & ~np.uint64(1), 0), WINDOW)[good]
    goes_on = np.concatenate([[False], slot[1:] & (codes[1:] == codes[:-1]) & (of[1:] == of[:-1]), [False]])
    values[:, 0] |= goes_on[good]
    values[:, -1] |= goes_on[good + WINDOW]
    first = np.searchsorted(start, bounds)
    return of[good], good - first[of[good]], hashes[good], values


def exact_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, put together from runs of 1, 2, 4 and more words."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    runs, width, out, done = words, 1, np.zeros(len(words), np.uint64), 0
    while True:
        if size & width:
            n = len(words) - done - width + 1
            out = mix(out[:n]) + runs[done:done + n]
            done += width
        if done == size:
            return mix(out)
        runs, width = mix(runs[:-width]) + runs[width:], 2 * width


def exact_texts(texts: pa.Array, sizes: list[int] | None, templated: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, place, hash and size of runs of words: the first of each kind in the given ``sizes``.

    Without ``sizes``, all words of each text that is not in ``templated``.
    """
    words, bounds = word_hashes(texts)
    lengths = np.diff(bounds)
    alone = np.setdiff1d(np.flatnonzero(lengths), templated)
    found = [np.zeros((4, 0), np.uint64)]
    for size in np.unique(lengths[alone]).tolist() if sizes is None else sizes:
        hashes = exact_runs(words, size)
        at = bounds[alone[lengths[alone] == size]] if sizes is None else np.arange(len(hashes))
        of = np.searchsorted(bounds, at, "right") - 1
        at, of = at[at + size <= bounds[of + 1]], of[at + size <= bounds[of + 1]]
        found.append(np.stack([of, at - bounds[of], hashes[at].view(np.int64), np.full(len(at), size)]).astype(np.int64).view(np.uint64))
    of, place, hashes, size = np.concatenate(found, 1)
    return of.view(np.int64), place.view(np.int64), hashes, size.view(np.int64)


def _rows(id_column: str, bitmap: bytes | None, sizes: list[int] | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        wanted = None if bitmap is None else np.unpackbits(np.frombuffer(bitmap, np.uint8)).astype(bool)
        for batch in slices(batches, "text"):
            of, place, hashes, values = templates(batch["text"])
            parts = [(of, place, hashes, np.zeros(len(of), np.int64), values)]
            if sizes != []:
                exact = exact_texts(batch["text"], sizes, of)
                parts.append((*exact, np.zeros((len(exact[0]), WINDOW), np.uint64)))
            for part in parts:
                if wanted is not None:
                    hit = wanted[part[2] >> np.uint64(64 - FILTER_BITS)]
                    part = [x[hit] for x in part]
                of, place, hashes, size, values = part
                if size.any():  # one place in a text is enough
                    once = np.unique(np.stack([of, hashes.view(np.int64), size]), axis=1, return_index=True)[1]
                    of, place, hashes, size, values = (x[once] for x in part)
                yield pa.RecordBatch.from_arrays(
                    [batch[id_column].take(pa.array(of)), pa.array(place, pa.int64()), pa.array(hashes.view(np.int64)), pa.array(size, pa.int64()),
                     pa.array(list(values.view(np.int64)), pa.list_(pa.int64()))], ["id", "place", "template", "size", "slots"])
    return run


#: ``size`` is the number of words that stand as they are, and 0 for templates.
_SCHEMA = "id long, place long, template long, size long, slots array<long>"


def sequence(place: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The longest sequence of pairs in which both numbers rise, gaps in ``at`` counted against it; as indices."""
    order = np.lexsort((place, at))
    rows = np.split(order, np.flatnonzero(np.diff(at[order])) + 1)
    best, last = np.full(place.max() + 2, -np.inf), np.full(place.max() + 2, -1)
    score, before = np.ones(len(place)), np.full(len(place), -1)
    for row in rows:
        here = place[row]
        top = np.maximum.accumulate(best)
        owner = last[np.maximum.accumulate(np.where(best == top, np.arange(len(best)), 0))]
        gain = top[here] - GAP * (at[row[0]] - 1)
        on = gain > 0
        score[row[on]] += gain[on]
        before[row[on]] = owner[here[on]]
        reach = score[row] + GAP * at[row[0]]
        better = reach > best[here + 1]
        best[here[better] + 1], last[here[better] + 1] = reach[better], row[better]
    chain = [int(score.argmax())]
    while before[chain[-1]] >= 0:
        chain.append(int(before[chain[-1]]))
    return np.array(chain[::-1])


def same_each_time(old: np.ndarray, new: np.ndarray) -> bool:
    """Whether each value was always exchanged for the same one; both have a row for each template.

    A value of several words may stand for one of a single word. A template that ends with
    it then shows its first word, and one that begins with it shows its last word.
    """
    firsts, lasts = {}, {}
    for row, column in zip(*np.nonzero(old)):
        value, now = old[row, column] & ~1, new[row, column]
        if column > 0 or now % 2 == 0:
            firsts.setdefault(value, set()).add(now & ~1)
        if column < WINDOW - 1 or now % 2 == 0:
            lasts.setdefault(value, set()).add(now & ~1)
    return all(len(firsts.get(value, ())) <= 1 or len(lasts.get(value, ())) <= 1 for value in firsts.keys() | lasts.keys())


def _compare(coverage: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                hits, windows = batch["hits"][i].values, batch["windows"][i].as_py()
                place, at = (hits.field(name).to_numpy() for name in ("place", "at"))
                old, new = (hits.field(name).flatten().to_numpy().reshape(-1, WINDOW) for name in ("old", "new"))
                step = at - place
                steps, n = np.unique(step, return_counts=True)
                ways = [np.flatnonzero(step == s) for s in steps[n >= coverage * windows]]
                if len(steps) > 1:
                    ways.append(sequence(place, at))
                for way in ways:
                    share = len(np.unique(place[way])) / windows
                    if share >= coverage and same_each_time(old[way], new[way]):
                        out.append((batch["doc_id"][i].as_py(), batch["item_id"][i].as_py(), share, bool((old[way] | 1 == new[way] | 1).all())))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.bool_()))],
                                             ["doc_id", "item_id", "coverage", "exact"])
    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5) -> DataFrame:
    """One row for each document and benchmark item found in it: ``doc_id``, ``item_id``, ``coverage``, ``exact``.

    ``coverage`` is the share of the item's templates found in order, at the best place;
    ``exact`` says that no value was exchanged there. Items without a template need all
    their words in a row. Null and empty texts and rows without an id match nothing. Rows
    that repeat an id count as one document or item. Empty tables give an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null")
    items = stored(map_texts(items, _rows("item_id", None), _SCHEMA).dropDuplicates(["id", "place", "template"]), "item-templates")
    sizes = [row["size"] for row in items.where("size > 0").select("size").distinct().collect()]
    windows = items.groupBy("id").agg(F.countDistinct("place").alias("windows"), (F.max("place") + WINDOW).alias("length"))
    bitmap = np.zeros(1 << FILTER_BITS, bool)  # at most 2 ** FILTER_BITS numbers come to the driver, whatever the benchmark's size
    bits = items.select(F.shiftrightunsigned("template", 64 - FILTER_BITS).alias("bit")).distinct().toArrow()["bit"]
    bitmap[bits.to_numpy()] = True
    found = map_texts(docs, _rows("doc_id", np.packbits(bitmap).tobytes(), sizes), _SCHEMA)
    # Stretches are four items long and begin every two, so that one of them holds the whole of what is up to two items long.
    stretch = F.floor(F.col("at") / (2 * F.col("length"))).cast("long")
    pairs = (found.withColumnsRenamed({"id": "doc_id", "place": "at", "slots": "new"})
             .join(items.withColumnsRenamed({"id": "item_id", "slots": "old"}), ["template", "size"])
             .join(windows.withColumnRenamed("id", "item_id"), "item_id")
             .withColumn("stretch", F.explode(F.array(stretch - 1, stretch)))
             .groupBy("doc_id", "item_id", "stretch", "windows")
             .agg(F.collect_set(F.struct("place", "at", "old", "new")).alias("hits"))
             .where(F.size(F.array_distinct("hits.place")) >= coverage * F.col("windows")))
    return (map_texts(pairs.select("doc_id", "item_id", "windows", "hits"), _compare(coverage), "doc_id long, item_id long, coverage double, exact boolean")
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("coverage", "exact")).alias("best"))
            .select("doc_id", "item_id", "best.coverage", "best.exact"))


def _as_words(text: Column) -> Column:
    """The words of a text, ASCII capitals as small letters, with single spaces between them."""
    return F.trim(F.regexp_replace(F.translate(text, ascii_uppercase, ascii_lowercase), r"[\x20\x09-\x0D]+", " "))


def copied_lines(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id`` of each document of which the whole text or a whole line is one of the ``items``."""
    line = F.explode(F.array_distinct(F.concat(F.array("text"), F.split("text", "\n"))))
    lines = docs.select(F.col("doc_id").cast("long"), line.alias("line")).select("doc_id", _as_words(F.col("line")).alias("words"))
    return lines.join(items.select(_as_words(F.col("text")).alias("words")).where("words != ''").distinct(), "words", "left_semi").select("doc_id")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id stay.

    An item of fewer than ``SHORT`` words counts only where it is a whole line or the whole
    document, since other texts may well contain it.
    """
    short = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) < SHORT
    leaks = benchmark_leaks(docs, benchmark.where(~short), coverage).select("doc_id")
    if not benchmark.where(short).isEmpty():
        leaks = leaks.union(copied_lines(docs, benchmark.where(short)))
    return docs.join(stored(leaks.distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)
