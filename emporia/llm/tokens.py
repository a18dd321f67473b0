"""Token ids of whole texts with a stored public tokenizer."""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import batched, chain

import numpy as np

from emporia.llm.text import LOWER

CACHED_WORDS = 1_000_000
# Punctuation after an ASCII letter or digit at the end of a word; apostrophes can begin a token.
TRAILING = re.compile(rb"[!-&(-/:-@\[-`{-~](?<=[0-9A-Za-z].)[!-&(-/:-@\[-`{-~]*(?=\s|\Z)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Numbered(dict):
    """Numbers words in the order in which they are first asked for; ``new`` collects them."""

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words.

    It suits tokenizers that lower-case texts, split punctuation from words and drop white space: their
    ids of a text are those of its words one after another.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.place = Numbered()
        self.starts, self.lengths, self.ids = [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint32)]

    def learn(self) -> None:
        words, self.place.new = self.place.new, []
        found = []
        for some in batched(words, 10_000):
            found += [x.ids for x in self.tokenizer.encode_batch([w.decode() for w in some], add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(lengths) - lengths]
        self.lengths = np.r_[self.lengths, lengths]
        self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum())]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and each text's number of ids."""
        # Special tokens look like <|this|>; texts with any are left as they are.
        words = [(t if b"<|" in t else TRAILING.sub(rb" \g<0>", t).translate(LOWER)).split() for t in texts]
        flat = [w for x in words for w in x]
        if len(self.place) > CACHED_WORDS:
            self.forget()
        place = np.fromiter(map(self.place.__getitem__, flat), np.int64, len(flat))
        if self.place.new:
            self.learn()
        sizes = self.lengths[place]
        ends = np.r_[0, np.cumsum(sizes)]
        within = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes)
        texts_end = np.cumsum([len(x) for x in words], dtype=np.int64)
        return self.ids[np.repeat(self.starts[place], sizes) + within], np.diff(np.r_[0, ends[texts_end]])


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder for a tokenizer file, kept for as long as the process runs."""
    return WordEncoder(path)
