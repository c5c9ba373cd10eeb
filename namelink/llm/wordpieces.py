"""Token ids of whole texts, one stored public tokenizer, each distinct word encoded once."""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np


def default_tokenizer() -> str:
    """Path of the word BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# The tokenizer's own split of printable ASCII words without apostrophes.
PARTS = re.compile(r"[a-z]+|[0-9]|[^a-z0-9]+")


class WordEncoder:
    """Encode texts with a tokenizer that never joins characters across white space.

    The ids of a text are then the ids of its words in turn, so a word met
    again is looked up instead of encoded.  The store of words is emptied when
    it holds ``max_words``; that bounds memory and changes no result.
    """

    def __init__(self, path: str, max_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model.tokenize
        self.max_words = max_words
        self.words: dict[bytes, bytes] = {}

    def word(self, word: str) -> list[int]:
        """Ids of one word; plain ones go straight to the vocabulary's merges, which is faster."""
        if word.isascii() and word.isprintable() and "'" not in word and "<|" not in word:
            return [t.id for part in PARTS.findall(word.lower()) for t in self.merges(part)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, text: str | None, end: int) -> np.ndarray:
        """Ids of ``text`` (null: empty) followed by ``end``, as little-endian unsigned 32-bit integers."""
        parts = (text or "").encode().split()
        known = self.words
        if len(known) > self.max_words:
            known.clear()
        for word in set(parts).difference(known):
            known[word] = np.array(self.word(word.decode()), "<u4").tobytes()
        return np.frombuffer(b"".join([*map(known.__getitem__, parts), np.uint32(end).tobytes()]), "<u4")


@cache
def encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, kept between tasks."""
    return WordEncoder(path)
