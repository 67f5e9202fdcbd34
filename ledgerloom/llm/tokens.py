"""Turning texts into token ids with a ready-made vocabulary file."""

from __future__ import annotations

import gc
import json
import os
import re
import string
import sys
from array import array
from collections.abc import Callable, Hashable
from itertools import chain
from types import ModuleType
from typing import Any

import numpy as np

from .words import lower_case

_CUT = re.compile(r"(?<=\S) (?=\S)")
_UNCUT = re.compile(r" (?:(?!\S)|(?<!\S ))")  # a space that doesn't stand between two other characters
# Between a Latin word and the punctuation or line end after it, and between a single line end and such a word.
_LATIN = r"[0-9A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]"
_EDGE = re.compile(rf"(?<={_LATIN})(?=[.,\n])|(?<=\S\n)(?={_LATIN})")
# How byte-level vocabularies split a text before they join bytes.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LONG_SPACE = re.compile(r"\s{5000}")


def tokenizer_file(name: str) -> str:
    """The vocabulary file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cut_pieces(text: str) -> list[str]:
    """``text`` cut at every single space between two other characters, without these spaces."""
    return _CUT.split(text) if _UNCUT.search(text) else text.split(" ")


def per_worker(key: Hashable, build: Callable[[], Any]) -> Any:
    """What ``build()`` gave first in this Python process, which serves many tasks.

    This package travels with each task, so its own globals are new every
    time; the process keeps a module of its own instead.
    """
    kept = sys.modules.setdefault("_ledgerloom_kept", ModuleType("_ledgerloom_kept")).__dict__
    if key not in kept:
        kept[key] = build()
    return kept[key]


class Memory:
    """Remembers results by key, and forgets those not asked for lately beyond about ``size``."""

    def __init__(self, compute: Callable[[list], list], size: int):
        self.compute, self.half, self.new, self.old = compute, size // 2, {}, {}

    def recall(self, keys: set) -> dict:
        """A dictionary that holds the results of all ``keys``."""
        if len(self.new) > self.half:
            self.old, self.new = self.new, {}
        late = keys.difference(self.new)
        found = {k: self.old[k] for k in late if k in self.old}
        fresh = list(late.difference(found))
        self.new.update(found)
        self.new.update(zip(fresh, self.compute(fresh), strict=True))
        return self.new


def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteEncoder:
    """Encodes whole texts with a byte-level vocabulary whose ids follow the order of its merges.

    The ids equal those of the file's own library, which takes six times as long.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        alphabet = byte_alphabet()
        if held["normalizer"] or held["pre_tokenizer"]["type"] != "ByteLevel" or held["model"]["end_of_word_suffix"]:
            raise ValueError(f"{path}: no plain byte-level vocabulary")
        special = {t["content"] for t in held["added_tokens"]}
        ranks = {bytes([alphabet[c] for c in name]): i for name, i in held["model"]["vocab"].items()
                 if name not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in held["model"]["merges"]]
        if [held["model"]["vocab"][a + b] for a, b in merges] != list(range(256, 256 + len(merges))):
            raise ValueError(f"{path}: ids do not follow the order of merges")
        self.token_bytes = {i: data for data, i in ranks.items()}
        self.dtype = np.dtype("<u2" if len(held["model"]["vocab"]) <= 1 << 16 else "<u4")
        self.fast = tiktoken.Encoding("own", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.path, self.slow = path, None

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [self.encode_spaces(t) if len(t) >= 5000 and _LONG_SPACE.search(t) else self.fast.encode_ordinary(t)
                for t in texts]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian ids of every text, ``dtype`` wide; none for a null."""
        return [np.array(i, self.dtype).tobytes() for i in self.ids([t or "" for t in texts])]

    def encode_spaces(self, text: str) -> list[int]:
        """For texts with runs of white space so long that they overflow the fast library's stack."""
        self.slow = self.slow or load_tokenizer(self.path)
        return self.slow.encode(text, add_special_tokens=False).ids


class PieceEncoder:
    """Encodes texts piece by piece and remembers the pieces.

    Texts are cut before every single space between two other characters,
    where the byte-level and the word-end vocabularies never join tokens, so
    the ids equal those of the whole text.  A new piece is cut again at its
    punctuation, since most words were seen before with another mark or none.
    ``remembered`` bounds the memory.

    If the vocabulary ignores case and spaces and takes letters as one word, texts
    are lower-cased first and plain words go straight to its merges.
    """

    def __init__(self, path: str, remembered: int = 1_000_000):
        self.tokenizer = load_tokenizer(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.memory = Memory(self.encode_pieces, remembered)
        self.plain, self.merge = self.takes_plain_words(), self.tokenizer.model.tokenize

    def takes_plain_words(self) -> bool:
        normalizer, splitter, letters = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer, string.ascii_letters
        if normalizer is None or splitter is None or self.tokenizer.post_processor is not None:
            return False
        return all([w for w, _ in splitter.pre_tokenize_str(normalizer.normalize_str(space + text))] == [text.lower()]
                   for text in (letters, "5", ".") for space in ("", " "))

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces that follow a space; where that matters, a space marks a text's first piece."""
        if self.plain:
            cut = [[p] if p.isalpha() else _EDGE.split(p) for p in pieces]
        else:
            cut = [_EDGE.split(p[1:] if p[0] == " " else " " + p) for p in pieces]
        new, old = self.memory.new, self.memory.old
        known, parts = {}, set(chain.from_iterable(cut))
        for part in parts:  # most words were pieces before
            key = part if self.plain else part[1:] if part[:1] == " " else " " + part
            if key in new or key in old:
                known[part] = new[key] if key in new else old[key]
        fresh = list(parts.difference(known))
        if self.plain:
            words, fresh = fresh, []
            for part in words:
                if part.isascii() and part.isalpha():
                    known[part] = array(self.dtype.char, [t.id for t in self.merge(part.lower())]).tobytes()
                else:
                    fresh.append(part)
        for part, e in zip(fresh, self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False), strict=True):
            known[part] = array(self.dtype.char, e.ids).tobytes()  # quicker than numpy for a few ids
        return [known[c[0]] if len(c) == 1 else b"".join(map(known.__getitem__, c)) for c in cut]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian ids of every text, ``dtype`` wide; none for a null."""
        collects = gc.isenabled()
        gc.disable()  # the many short lists hold no cycles, and looking for some takes a fifth of the time
        try:
            return self.encode_all(texts)
        finally:
            if collects:
                gc.enable()

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        cut = [cut_pieces(lower_case(text or "") if self.plain else text or "") for text in texts]
        if not self.plain:
            for pieces in cut:
                pieces[0] = " " + pieces[0]
        known = self.memory.recall(set(chain.from_iterable(cut)))
        return [b"".join(map(known.__getitem__, pieces)) for pieces in cut]


def text_encoder(path: str) -> ByteEncoder | PieceEncoder:
    """This Python process's encoder for a vocabulary file, the fastest that gives its ids."""
    def build():
        try:
            return ByteEncoder(path)
        except ValueError:
            return PieceEncoder(path)

    return per_worker(("encoder", path), build)
