"""Token ids by a word-level vocabulary, with each distinct word encoded once per worker process."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd

from tidemart.llm.workers import release_memory

# A worker holds up to twice as many words: those asked for lately, and those before them.
CACHED_WORDS = 200_000
# Stored ids take two bytes: the vocabulary has 49,408 entries.
ID_TYPE = "<u2"

# Texts of Latin letters, ASCII signs and blanks, and the parts of their words after lower-casing: how the
# vocabulary's tokenizer splits a text. The capital dotted I is left out, since its small form has two characters.
LATIN = re.compile("[\t\n !-~À-įı-ɏ]*")
PART = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:\W|_)+")


def vocabulary_file(folder: str | None = None) -> str:
    """The word-level vocabulary in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[int, int]:
    """The letters by which the vocabulary names bytes: printable ones name themselves, others follow from 256."""
    printable = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in printable)}


class _Known(dict):
    """Token ids as bytes by text, found by ``encode`` when first asked for.

    Texts in ``older`` move back when asked for again, so frequent ones stay.
    """

    def __init__(self, encode):
        self.encode = encode
        self.older = {}

    def __missing__(self, text: str) -> bytes:
        ids = self.older.pop(text, None)
        if ids is None:
            ids = self.encode(text)
        self[text] = ids
        return ids

    def age(self) -> None:
        """Forget the texts that weren't asked for since the last call."""
        self.older = dict(self)
        self.clear()


class WordEncoder:
    """Token ids of texts as bytes.

    The vocabulary drops white space and never joins what it separates, so the
    ids of a text are those of its blank-separated words in a row. Latin words
    are split here and looked up by part; others take the tokenizer's full way.
    """

    letters = _byte_letters()

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        self.latin = _Known(self._word)
        self.others = _Known(lambda word: array("H", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes())

    def _word(self, word: str) -> bytes:
        """Ids of a Latin word. Its parts are words too, so a part and the same word alone are held once."""
        parts = PART.findall(word)
        return self._part(word) if len(parts) == 1 else b"".join([self.latin[p] for p in parts])

    def _part(self, part: str) -> bytes:
        spelled = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
        return array("H", [t.id for t in self.merge(spelled)]).tobytes()

    def _mixed(self, text: str) -> bytes:
        words = text.replace("\n", " ").replace("\t", " ").split(" ")
        return b"".join([self.latin[w.lower()] if LATIN.fullmatch(w) else self.others[w] for w in words])

    def encode(self, text: str) -> bytes:
        if LATIN.fullmatch(text):
            return b"".join(map(self.latin.__getitem__, text.lower().split()))
        return self._mixed(text)

    def trim(self) -> None:
        """Forget the words not seen for longest when there are more than a worker should hold."""
        for known in (self.latin, self.others):
            if len(known) > CACHED_WORDS:
                known.age()


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of this process, which keeps its words from one task to the next."""
    return WordEncoder(vocabulary)


def encoded_parts(frame: pd.DataFrame, encoder: WordEncoder, end_id: int, chars: int = 1 << 20) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """Rows of ``frame`` whose texts have about ``chars`` characters in all, with their ids and ``end_id``."""
    end, texts = np.array([end_id], ID_TYPE).tobytes(), frame["text"].fillna("")
    part = texts.str.len().cumsum() // chars
    release_memory()
    for _, rows in frame.groupby(part.to_numpy(), sort=False):
        encoder.trim()
        yield rows, [encoder.encode(t) + end for t in texts.loc[rows.index]]
