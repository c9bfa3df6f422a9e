"""Whole columns of text to token ids with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventide.llm.words import utf8

#: White space outside ASCII, for the byte-level split pattern.
FAR_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

#: New words that the library encodes in one text.
ROW = 1 << 14

_BYTE = np.arange(256)
_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_LETTER = ((_BYTE | 32) >= 97) & ((_BYTE | 32) <= 122) & (_BYTE < 128)
_ASCII = _BYTE < 128


def tokenizer_json(path: str) -> str:
    """The tokenizer file's content, which travels to the workers with the task."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def load_tokenizer(definition: str):
    """A tokenizer that leaves the use of CPUs to Spark."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    return Tokenizer.from_str(definition)


def splits_at_words(definition: str) -> bool:
    """Whether a text may be cut before white space, and after a letter or digit that no other follows."""
    d = json.loads(definition)
    pre = d.get("pre_tokenizer") or {}
    return (d.get("normalizer") is None and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
            and not pre.get("add_prefix_space") and not d.get("truncation") and not d.get("padding")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"]
                        for t in d.get("added_tokens", [])))


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of ranges that begin at ``start`` and are ``size`` long, one range after another."""
    places = np.repeat(start - np.cumsum(size) + size, size)
    places += np.arange(len(places))
    return places


class Encoder:
    """Encodes texts as the library does, each distinct word once.

    Byte-level tokenizers split a text by a pattern before they merge bytes. That
    pattern always splits before the first of some white space, and where a run of
    letters or digits ends; so texts are cut there, and the ids of words seen lately
    are kept, up to about ``most`` words. Other tokenizers, and texts that hold one of
    the tokenizer's own special strings, go through the library whole.
    """

    def __init__(self, definition: str, most: int = 500_000):
        self.tokenizer = load_tokenizer(definition)
        self.by_word = splits_at_words(definition)
        self.special = [t["content"] for t in json.loads(definition).get("added_tokens", [])]
        self.most = most
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        #: Bytes that each id stands for, where the tokenizer works on bytes.
        self.width = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.width[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known = pa.array([], pa.large_string())
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and how many each has."""
        ids = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.fromiter(map(len, ids), np.int64, len(ids))

    def _row_of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``_library``, for words in one text, which costs the library much less than many short ones.

        A word that does not begin with white space gets a line feed before it, which is a
        token of its own. The bytes that each token stands for tell where words end.
        """
        row = pc.replace_substring_regex(words, r"^([^\t-\r ])", "\n\\1")
        bare = pc.not_equal(pc.binary_length(row), pc.binary_length(words)).to_numpy(zero_copy_only=False)
        text = utf8(row)[0].tobytes().decode()
        if not any(special in text for special in self.special):
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            begins = np.concatenate([[0], np.cumsum(self.width[ids])])
            ends = np.concatenate([[0], np.cumsum(pc.binary_length(row).to_numpy())])
            at = np.searchsorted(begins, ends)
            if begins[-1] == ends[-1] and (begins[at] == ends).all() and (self.width[ids[at[:-1][bare]]] == 1).all():
                return np.delete(ids, at[:-1][bare]), np.diff(at) - bare
        return self._library(words.to_pylist())

    def _new_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``_library``, for distinct words in any order: first those that white space ends or far white space begins."""
        apart = pc.match_substring_regex(words, rf"^{FAR_SPACE}|([\t-\r ]|{FAR_SPACE})\z").to_numpy(zero_copy_only=False)
        order = np.concatenate([np.flatnonzero(apart), np.flatnonzero(~apart)])
        found = [self._library(words.filter(pa.array(apart)).to_pylist())]
        rest = words.filter(pa.array(~apart))
        found += [self._row_of_words(rest.slice(k, ROW)) for k in range(0, len(rest), ROW)]
        ids, sizes = map(np.concatenate, zip(*found))
        back = np.argsort(order)
        return ids[_ranges((np.cumsum(sizes) - sizes)[back], sizes[back])], sizes[back]

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``_library``, for distinct words; those not known yet are from now on."""
        at = pc.index_in(words, value_set=self.known)
        new = words.filter(at.is_null())
        ids, sizes = self._new_words(new)
        place = at.fill_null(0).to_numpy().astype(np.int64)
        place[at.is_null().to_numpy(zero_copy_only=False)] = len(self.known) + np.arange(len(new))
        self.known = pa.concat_arrays([self.known, new])
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        sizes = self.sizes[place]
        ids = self.ids[_ranges((np.cumsum(self.sizes) - self.sizes)[place], sizes)]
        if len(self.known) > self.most:
            self.known, self.ids, self.sizes = words, ids, sizes
        return ids, sizes

    def _cuts(self, texts: pa.Array, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Places in the bytes of all texts where one part ends and the next begins."""
        before, after = data[:-1], data[1:]
        space = _SPACE[after] & ~_SPACE[before]
        far = pc.match_substring_regex(texts, FAR_SPACE).to_numpy(zero_copy_only=False)
        if far.any():
            space &= _ASCII[before] | ~np.repeat(far, np.diff(bounds))[1:]
        ends = (_LETTER[before] & (_ASCII & ~_LETTER)[after]) | (_DIGIT[before] & (_ASCII & ~_DIGIT)[after])
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = space | ends
        cut[bounds] = True
        return np.flatnonzero(cut)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = utf8(texts)
        if len(data) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        cuts = self._cuts(texts, data, bounds)
        parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)),
                                                 pa.py_buffer(data)).dictionary_encode()
        ids, size = self._words(parts.dictionary)
        codes = parts.indices.to_numpy()
        each = size[codes]
        end = np.concatenate([[0], np.cumsum(each)])
        return ids[_ranges((np.cumsum(size) - size)[codes], each)], np.diff(end[np.searchsorted(cuts, bounds)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids (unsigned 32-bit) and how many each text has. Null is the empty text."""
        texts = texts.fill_null("")
        whole = np.full(len(texts), not self.by_word)
        for special in self.special:
            whole |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._encode_words(texts)
        ids, count = self._encode_words(texts.filter(pa.array(~whole)))
        rest, rest_count = self._library(texts.filter(pa.array(whole)).to_pylist())
        counts = np.empty(len(texts), np.int64)
        counts[~whole], counts[whole] = count, rest_count
        out = np.empty(counts.sum(), np.uint32)
        of_whole = np.repeat(whole, counts)
        out[~of_whole], out[of_whole] = ids, rest
        return out, counts


_encoders: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """This worker's encoder for a tokenizer; kept between tasks, so that known words stay known."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(definition)
    return _encoders[key]
