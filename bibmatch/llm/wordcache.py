"""Exact tokenizer output through a cache of words.

A byte-pair tokenizer never merges across the start of white space, so the ids
of a text are the ids of its words one after the other.  Words repeat, so each
worker encodes a word once and then looks it up."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# The characters with Unicode's White_Space property.
WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
# Texts whose words do not simply start at each blank or line break: other white
# space, runs of it, or the separators that Arrow also takes for white space.
ODD_SPACE = "  |\\n | \\n|\\n\\n\\n|\\n\\n\\z|\\n\\n<\\||[\\x00" + WHITE.replace("\n", "").replace(" ", "") + "]"
ODD_CONTROL = "[\\x1c-\\x1f]"
# Words that need no special handling: no white space but one before them.
PLAIN = "\\A[ \\n]?[^\\x00\u03a3\\x{530}-\\x{10ffff}" + WHITE + "]+\\z"
# How byte-level tokenizers without a pattern of their own split text; zero
# bytes stand alone.
BYTE_LEVEL = r"\x00|'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}\x00]+|\s+(?!\S)|\s+"
WORD_BYTES = 130  # of a cached word besides its letters and ids
# Characters of text read at a time; bounds the words held in memory at once.
SLICE_CHARS = 1 << 22


def tokenizer_spec(path: str) -> str:
    """The tokenizer file's content; a relative path is taken from
    ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), path), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable bytes stand for themselves, the others follow from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


LETTERS = dict(enumerate(byte_letters()))


def take_ranges(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``flat[start:start + size]``, one after the other."""
    before = np.cumsum(sizes) - sizes
    return flat[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


def numbered(pieces: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lists of strings as numbers: for all strings that are not empty, the
    place among the distinct ones, these, and how many each list holds."""
    strings = pieces.flatten()
    full = np.asarray(pc.greater(pc.binary_length(strings), 0))
    before = np.append(0, np.cumsum(full))
    offsets = np.asarray(pieces.offsets)
    coded = (strings if full.all() else strings.filter(pa.array(full))).dictionary_encode()
    return np.asarray(coded.indices), coded.dictionary.to_numpy(zero_copy_only=False), np.diff(before[offsets - offsets[0]])


class Merger:
    """Ids of many plain words in one call, for byte-level vocabularies that
    split words by the pattern of their tokenizer file and list their tokens in
    the order of their merges."""

    def __init__(self, spec: dict):
        import tiktoken

        model, split = spec["model"], spec["pre_tokenizer"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        if suffix:
            self.find = regex.compile(split["pretokenizers"][0]["pattern"]["Regex"])
        # A zero byte marks the end of a word; no plain word holds one.
        byte_of = {letter: b for b, letter in LETTERS.items()}
        ranks = {}
        for token, number in vocab.items():
            ends = bool(suffix) and token.endswith(suffix)
            letters = token.removesuffix(suffix) if ends else token
            if all(c in byte_of for c in letters):
                ranks[bytes(map(byte_of.__getitem__, letters)) + b"\0" * ends] = number
        self.suffix = suffix
        self.between = vocab[LETTERS[32] + suffix] if suffix else vocab[LETTERS[0]]
        self.encode = tiktoken.Encoding(
            "words", pat_str="[^\\x00]*\\x00" if suffix else BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    @staticmethod
    def serves(spec: dict) -> bool:
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or model.get("ignore_merges"):
            return False
        made = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        steps = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
        if model.get("end_of_word_suffix"):
            known = steps == ["NFC", "Replace", "Lowercase"] and [x["type"] for x in split.get("pretokenizers", [])] == ["Split", "ByteLevel"]
        else:
            known = not spec["normalizer"] and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        return known and made == sorted(made)

    def __call__(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the number of ids of each word."""
        if self.suffix:
            words = np.array(unicodedata.normalize("NFC", "\n".join(words)).lower().split("\n"), object)
            parted = ~np.fromiter(map(str.isalpha, words), bool, len(words))
            # Each part that the pattern finds ends like a word.
            words[parted] = self.find.sub("\\g<0>\0", "\n".join(words[parted])).replace("\0\n", "\n").removesuffix("\0").split("\n")
            text = "\0 \0".join(words) + "\0 \0"
        else:
            text = "\0".join(words) + "\0"
        ids = np.array(self.encode(text), np.uint32)
        ends = np.flatnonzero(ids == self.between)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1


class WordCache:
    """``encode`` gives the ids of whole texts exactly as the tokenizer does
    with ``add_special_tokens=False``.  The cache starts anew when it holds
    about ``max_bytes``, which bounds its memory."""

    def __init__(self, spec: str, max_bytes: int = 160 << 20, long_chars: int = 256):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.max_bytes, self.long_chars = max_bytes, long_chars
        self.encode_long = None  # set to encode words of more than ``long_chars`` characters another way
        parts = json.loads(spec)
        self.merge = Merger(parts) if Merger.serves(parts) else None
        self.drops_space = self._library(" a") == self._library("a")
        self.find = re.compile(f"[^{WHITE}]+" if self.drops_space else f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+").findall
        self.lowers = self.drops_space and self._library("Aa") == self._library("aa")
        self._clear()

    def _clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.ends, self.bytes = np.zeros(0, np.uint32), np.zeros(1, np.int64), 0

    def _library(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _word(self, word: str) -> list[int]:
        return (self.encode_long if self.encode_long and len(word) > self.long_chars else self._library)(word)

    def _add(self, words: np.ndarray) -> None:
        """Encode words that are not in the cache yet."""
        column = pa.array(words, pa.large_string())
        plain = np.zeros(len(words), bool)
        if self.merge:
            plain = np.asarray(pc.match_substring_regex(column, PLAIN)) & ~np.asarray(pc.match_substring(column, "<|"))
            plain &= np.asarray(pc.binary_length(column)) <= self.long_chars
        sizes, ids = np.zeros(len(words), np.int64), []
        if plain.any():
            found, sizes[plain] = self.merge(words[plain])
            ids.append(found)
        others = [self._word(words[k]) for k in np.flatnonzero(~plain)]
        sizes[~plain] = [len(x) for x in others]
        ids.append(np.fromiter(chain.from_iterable(others), np.uint32))
        order = np.argsort(~plain, kind="stable")  # the order of ``ids``
        starts = np.empty(len(words), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        self.ids = np.concatenate([self.ids, take_ranges(np.concatenate(ids), starts, sizes)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.bytes += WORD_BYTES * len(words) + column.nbytes + 4 * int(sizes.sum())

    def _numbers_of(self, distinct: np.ndarray) -> np.ndarray:
        get = self.numbers.get
        numbers = np.fromiter(map(get, distinct, repeat(-1)), np.int64, len(distinct))
        new = numbers < 0
        if new.any():
            numbers[new] = len(self.numbers) + np.arange(int(new.sum()))
            self._add(distinct[new])
        return numbers

    def _pieces(self, texts: pa.Array) -> pa.ListArray:
        """The words of texts with plain white space, as ``find`` gives them."""
        if self.drops_space:
            return pc.utf8_split_whitespace(texts)
        for white in " \n":
            texts = pc.replace_substring(texts, white, "\0" + white)
        return pc.split_pattern(texts, "\0")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids as one array, and the number of ids of each text."""
        if self.bytes > self.max_bytes:
            self._clear()
        column = pa.array(texts, pa.large_string())
        if self.lowers:  # fewer words
            column = pc.if_else(pc.match_substring(column, "<|"), column, pc.ascii_lower(column))
        odd = np.asarray(pc.match_substring_regex(column, ODD_CONTROL if self.drops_space else ODD_SPACE))
        plain = column.filter(pa.array(~odd)) if odd.any() else column
        found = [numbered(self._pieces(plain))]
        if odd.any():
            found.append(numbered(pa.array([self.find(t) for t in column.filter(pa.array(odd)).to_pylist()], pa.large_list(pa.large_string()))))
        numbers, counts = np.concatenate([self._numbers_of(distinct)[at] for at, distinct, _ in found]), np.concatenate([f[2] for f in found])
        if odd.any():  # back into the order of the texts
            back = np.argsort(np.argsort(odd, kind="stable"), kind="stable")
            numbers, counts = take_ranges(numbers, (np.cumsum(counts) - counts)[back], counts[back]), counts[back]
        starts, sizes = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        ids = take_ranges(self.ids, starts, sizes)
        total = np.concatenate(([0], np.cumsum(sizes)))
        last = np.cumsum(counts)
        return ids, total[last] - total[last - counts]


_HELD: dict = {}


def worker_cache(key, make, anew: bool = False):
    """The cache that the tasks of a worker process share for ``key``.  A process
    holds one at a time: another key replaces it, so the caches of jobs that run
    one after the other do not add up."""
    if anew or key not in _HELD:
        _HELD.clear()
        _HELD[key] = make()
    return _HELD[key]


def shared_cache(spec: str) -> WordCache:
    """One cache for all tasks that a worker process runs."""
    return worker_cache(("ids", spec), lambda: WordCache(spec))


def text_slices(batch, text_col: str, chars: int = SLICE_CHARS):
    """(first row, texts) of an Arrow batch in slices of about ``chars``
    characters; null texts are empty."""
    column, first, texts, held = batch.column(text_col), 0, [], 0
    for row in range(batch.num_rows):
        text = column[row].as_py() or ""
        texts.append(text)
        held += len(text)
        if held >= chars:
            yield first, texts
            first, texts, held = row + 1, [], 0
    if texts:
        yield first, texts
