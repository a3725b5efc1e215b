"""Token ids of whole texts for tokenizers that look at each word by itself.

Such a tokenizer drops white space, so a text's ids are those of its words, one
after the other. Every distinct word is encoded once by the library, which is
many times faster than encoding whole texts.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from martwright.llm.pieces import PieceCache, binary_array
from martwright.llm.words import LOWER, Words, split_words

ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON; ``path`` defaults to a file in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class WordTokenizer:
    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special}
        self.cache = PieceCache(self._encode)
        if self._plain([" Ab\n c's "])[0] != [i for ids in self._plain(["Ab", "c's"]) for i in ids]:
            raise ValueError("this tokenizer's ids depend on white space; its texts can't be encoded word by word")
        # If the tokenizer ignores case, so does the cache, which then has fewer words.
        capitals = [chr(c) for c in range(ord("A"), ord("Z") + 1)]
        self.ignores_case = self._plain(capitals) == self._plain([c.lower() for c in capitals])
        # If a full stop or comma behind a letter is a piece of its own, words are cached without it.
        self.cuts_stops = all(self._plain([f"ab{s}"])[0] == [*self._plain(["ab"])[0], *self._plain([s])[0]] for s in ".,")

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode(self, words: list[bytes]) -> list[list[int]]:
        """Ids of distinct words, many in one text with a special token between them."""
        texts = [w.decode() for w in words]
        between = next(iter(self.special), None)
        alone = [i for i, t in enumerate(texts) if between is None or any(s in t for s in self.special)]
        found = dict(zip(alone, self._plain([texts[i] for i in alone]), strict=True))
        rest = [i for i in range(len(texts)) if i not in found]
        for at in range(0, len(rest), 1000):
            group = rest[at : at + 1000]
            ids = np.array(self._plain([between.join(texts[i] for i in group)])[0])
            cuts = np.flatnonzero(ids == self.special[between])
            ends = np.append(cuts, len(ids)).tolist()
            flat = ids.tolist()
            found.update((i, flat[a:b]) for i, a, b in zip(group, [0, *(cuts + 1).tolist()], ends, strict=True))
        return [found[i] for i in range(len(texts))]

    def _folded(self, words: Words) -> np.ndarray:
        """The words' bytes in lower case, but for words that might hold a special token once they are."""
        data = LOWER[words.data]
        for first in {s.encode()[0] for s in self.special}:
            for word in np.unique(np.searchsorted(words.starts, np.flatnonzero(data == first), side="right") - 1):
                own = slice(words.starts[word], words.ends[word])
                data[own] = words.data[own]
        return data

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's begin, plus the end. A null text has none."""
        words = split_words(texts)
        length, first = words.ends - words.starts, words.first
        inside = np.zeros(len(words.data) + 1, np.int8)
        inside[words.starts] += 1
        inside[words.ends] -= 1
        data = self._folded(words) if self.ignores_case else words.data
        packed = data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
        if self.cuts_stops:
            stop = words.data[words.ends - 1]
            cut = np.flatnonzero(((stop == ord(".")) | (stop == ord(","))) & (length > 1) & ASCII_LETTER[words.data[words.ends - 2]])
            length[cut] -= 1
            length, first = np.insert(length, cut + 1, 1), first + np.searchsorted(cut, first)
        flat, counts = self.cache.ids(binary_array(packed, np.append(0, np.cumsum(length))))
        return flat, np.append(0, np.cumsum(counts))[first]


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> WordTokenizer:
    """A tokenizer that a worker process keeps from task to task, with all words it has encoded."""
    return WordTokenizer(definition)
