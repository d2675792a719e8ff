"""Token ids of whole texts, with each distinct word encoded once per worker.

Public BPE tokenizers treat a text as a row of words, so a word's ids do not depend on its neighbours.
A bounded cache maps words to ids; the tokenizer itself only sees words that the cache lacks.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# About 200 bytes an entry.
CACHED_WORDS = 700_000
# White space as tokenizers see it: without the four separator controls that Python adds.
SPACE, SOLID = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class CachedEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, to little-endian 32-bit ids.

    ``white_space`` says whether the tokenizer keeps white space, joined to the word after it.
    """

    def __init__(self, path: str, white_space: bool):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.white_space = white_space
        self.ids: dict[str | bytes, bytes] = {}
        self.common: dict[str | bytes, bytes] = {}
        self.pieces = {i: piece for piece, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}

    def start_from(self, common: dict[str | bytes, bytes]) -> None:
        """Take over the ids of words that are encoded already."""
        if common is not self.common:
            self.common, self.ids = common, dict(common)

    def decode(self, ids: bytes) -> str:
        """What ``Tokenizer.decode(ids, skip_special_tokens=False)`` gives for a tokenizer without decoder: its pieces."""
        return " ".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def words(self, text: str) -> list:
        if not self.white_space:
            return text.encode("utf-8", "replace").split()
        if re.search(SPACE + SPACE, text):
            return re.findall(f"{SPACE}*{SOLID}+|{SPACE}+", text)
        first, *rest = text.replace("\n", " \n").split(" ")
        return [first, *[w if w[:1] == "\n" else " " + w for w in rest]]

    def encode(self, text: str | None) -> bytes:
        words = self.words(text or "")
        if new := list(set(words).difference(self.ids)):
            if len(self.ids) + len(new) > CACHED_WORDS:
                self.ids = dict(self.common)
                new = list(set(words).difference(self.ids))
            texts = new if self.white_space else [w.decode("utf-8") for w in new]
            for word, found in zip(new, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                self.ids[word] = np.array(found.ids, "<u4").tobytes()
        return b"".join([self.ids[w] for w in words])


@lru_cache(maxsize=2)
def encoder(path: str, white_space: bool) -> CachedEncoder:
    """One encoder per worker process, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachedEncoder(path, white_space)
