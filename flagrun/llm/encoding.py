"""Token ids of whole texts, from a word-level cache over a BPE tokenizer.

The tokenizer drops white space and lower-cases, so a text's ids are the ids of
its words one after another.  Each task encodes a word once and joins cached ids.
"""

from __future__ import annotations

import os
import unicodedata

import numpy as np

#: Closes every document.
END_ID = 2
#: Words kept per Python worker (about 200 bytes each) before the cache starts anew.
CACHE_WORDS = 1_000_000


def tokenizer_path(folder: str | None = None) -> str:
    """The word-level BPE file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> dict[int, int]:
    """Byte-level BPE writes each byte as one visible character; others start at 256."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: 256 + i for i, b in enumerate(hidden)}


class WordEncoder(dict):
    """Maps a word (UTF-8 bytes, A-Z lower-cased) to its ids as little-endian uint32 bytes."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        text = word.decode()
        if len(word) > 1 and word[-1:] in b".," and word[-2:-1].isalpha():
            # A letter and the punctuation after it never share a token.
            ids = self[word[:-1]] + self[word[-1:]]
        elif text.isalpha() and text == unicodedata.normalize("NFC", text).lower():
            # Letters only: one piece for the merges, with nothing to normalise.
            spelled = word.decode("latin-1").translate(self.letters)
            ids = np.array([t.id for t in self.model.tokenize(spelled)], "<u4").tobytes()
        else:
            encoded = self.tokenizer.encode(text, add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text and the closing id, as little-endian uint32 bytes."""
        data = (text or "").encode()
        # Special tokens are written in lower case only, so texts that hold one keep their letters.
        words = data.split() if b"<|" in data else data.lower().split()
        return b"".join([*map(self.__getitem__, words), END_BYTES])


END_BYTES = np.array([END_ID], "<u4").tobytes()
_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, loaded on first use."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
