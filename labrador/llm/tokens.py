"""Token ids of whole texts, encoding each distinct word once.

Made for tokenizers that drop white space and never merge across it: there the ids of a text
are those of its words, one after the other, and a text mostly repeats words already seen.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import islice
from struct import pack
from unicodedata import is_normalized

from tokenizers import Tokenizer

MODEL_FILE = "word_bpe_49k.json"
MARKS = b".,!?;:"


def read_model(path: str | None = None) -> str:
    """The tokenizer's JSON, read here once and sent along with the tasks.

    ``path`` defaults to the word tokenizer in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), encoding="utf-8") as f:
        return f.read()


#: Byte-level tokenizers write a byte as the character of its code, or as one from 256 on where that is not printable.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARS = dict(zip((b for b in range(256) if b not in PRINTABLE), range(256, 512)))


class WordTokenizer(dict):
    """Maps a word (bytes) to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, model: str, most_words: int = 600_000):
        super().__init__()
        self.tokenizer, self.most_words = Tokenizer.from_str(model), most_words
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        bare = word.rstrip(MARKS)
        letters = bare.decode()
        if word.isalpha() and word.islower():  # the usual case, in ASCII
            ids = [t.id for t in self.model.tokenize(letters)]
            out = pack(f"<{len(ids)}I", *ids)
        elif letters.isalpha() and letters == letters.lower() and (letters.isascii() or is_normalized("NFC", letters)):
            # Letters are one piece to the tokenizer, and marks after them another.
            if bare != word:
                out = self[bare] + self[word[len(bare):]]
            else:
                ids = [t.id for t in self.model.tokenize(word.decode("latin-1").translate(BYTE_CHARS))]
                out = pack(f"<{len(ids)}I", *ids)
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            out = pack(f"<{len(ids)}I", *ids)
        if len(self) >= self.most_words:
            for late in list(islice(self, self.most_words // 2, None)):  # common words came early
                del self[late]
        self[word] = out
        return out

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; a null text has none."""
        data = (text or "").encode()
        if b"<|" not in data:  # special tokens are told apart by case, all else is lower-cased anyway
            data = data.lower()
        return b"".join(map(self.__getitem__, data.split()))


@lru_cache(maxsize=1)
def word_tokenizer(model: str, most_words: int = 600_000) -> WordTokenizer:
    """One tokenizer per process, so that tasks share the words seen unless they clear them; a word takes about 200 bytes."""
    return WordTokenizer(model, most_words)
