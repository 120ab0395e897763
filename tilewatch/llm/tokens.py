"""Token ids of whole texts, encoded word by word with a cache.

Most words of a corpus repeat, so a block of texts is cut at spaces and line
ends, each distinct word is encoded once, and the ids are put back together by
Arrow.  This equals encoding the text as a whole for tokenizers that drop
white space and never merge across it.
"""

from __future__ import annotations

import os
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words kept by each Python worker; the cache starts anew when it is full.
CACHED_WORDS = 1_000_000
_PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def read_tokenizer(path: str) -> str:
    """A tokenizer file's text, which jobs carry to the executors."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> WordEncoder:
    """This worker's encoder, kept between tasks."""
    return WordEncoder(tokenizer)


def _byte_letters() -> list[str]:
    """Byte-level vocabularies write each byte as a printable character: itself, or one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes Arrow string arrays; ``tokenizer`` is the JSON text of a word-level BPE tokenizer."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(tokenizer)
        self.model = self.whole.model
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}

    def _encode(self, word: str) -> bytes:
        """Ids of one word as int32.  Latin letters with punctuation behind go to the model in two parts."""
        core = word.rstrip(_PUNCTUATION)
        if not core.isalpha() or not core.isascii() and max(core) > "ÿ":
            return self._pack(self.whole.encode(word, add_special_tokens=False).ids)
        core, tail = core.lower(), word[len(core):]
        ids = self.known.get(core)
        if ids is None:
            seen = core if core.isascii() else "".join(self.letters[b] for b in core.encode())
            ids = self.known[core] = self._pack([x.id for x in self.model.tokenize(seen)])
        if not tail:
            return ids
        end = self.known.get(tail)
        if end is None:
            end = self.known[tail] = self._pack(self.whole.encode(tail, add_special_tokens=False).ids)
        return ids + end

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return array("i", ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and each text's offsets in them; null counts as empty."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        cut = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        words = cut.flatten().dictionary_encode()
        known, encode = self.known, self._encode
        ids = [known.get(word) or encode(word) if word else b"" for word in words.dictionary.to_pylist()]
        ends = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4, out=ends[1:])
        flat = np.frombuffer(b"".join(ids), np.int32)
        lists = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(flat)).take(words.indices)
        at = np.asarray(cut.offsets) - cut.offsets[0].as_py()
        starts = np.asarray(lists.offsets)
        return np.asarray(lists.flatten()), starts[at] - starts[0]

    def encode_closed(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, with ``end_id`` after each text."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def crc32_of(ids: np.ndarray) -> int:
    """Unsigned crc32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
