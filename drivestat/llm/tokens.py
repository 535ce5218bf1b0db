"""Token ids of texts, with each distinct word tokenized once.

A byte-pair tokenizer that cuts a text into words before it merges gives a word
the same ids wherever it stands, and most words of a corpus are repeats. So new
words are tokenized together in one call, and their ids are kept for the texts
that follow: first by what stands between white space ("Then,"), then by word
("then" and ",").
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import regex
from tokenizers import Tokenizer

#: Separators for Python's split, but not white space for a tokenizer.
_CONTROLS = ("\x1c", "\x1d", "\x1e", "\x1f")
_MOST_CHUNKS = 500_000
_MOST_WORDS = 1_200_000


class WordTokenizer:
    """Ids of texts as bytes: little-endian unsigned 32-bit numbers in order.

    Tokenizers of another build than the one described encode each text whole.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self._tokenizer.to_str())
        self._whole_only = [*_CONTROLS, *(t["content"] for t in spec["added_tokens"])]
        self._chunks: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}
        suffix = spec["model"].get("end_of_word_suffix")
        rules = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        cutters = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        self._pattern = None
        if suffix and rules == ["NFC", "Replace", "Lowercase"] and [c["type"] for c in cutters] == ["Split", "ByteLevel"]:
            self._pattern = regex.compile(cutters[0]["pattern"]["Regex"])
            vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
            self._ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self._ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4") for e in encoded]

    def _cut(self, chunk: str) -> list[str]:
        if not chunk.isascii():  # a tokenizer has no special rule for a final sigma
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        return self._pattern.findall(chunk.lower())

    def _learn(self, chunks: set[str]) -> None:
        """Adds the ids of new chunks, tokenizing only words that are new as well."""
        cut = {chunk: self._cut(chunk) for chunk in chunks}
        words = set().union(*cut.values())
        if len(self._words) > _MOST_WORDS:
            self._words.clear()
        new = list(words.difference(self._words))
        if new:
            ids = np.concatenate(self._encode([" ".join(new[at : at + 500]) for at in range(0, len(new), 500)]))
            ends = np.flatnonzero(self._ends[ids]) + 1
            if len(ends) != len(new):
                raise ValueError("the tokenizer does not end each word with its suffix")
            data, start = ids.tobytes(), 0
            for word, end in zip(new, (4 * ends).tolist(), strict=True):
                self._words[word] = data[start:end]
                start = end
        self._chunks.update((chunk, b"".join([self._words[w] for w in parts])) for chunk, parts in cut.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [
            text.split() if self._pattern and not any(s in text for s in self._whole_only) else None
            for text in texts
        ]
        if len(self._chunks) > _MOST_CHUNKS:
            self._chunks.clear()
        self._learn(set().union(*filter(None, cut)).difference(self._chunks))
        ids_of = self._chunks.__getitem__
        return [
            self._encode([text])[0].tobytes() if chunks is None else b"".join(map(ids_of, chunks))
            for text, chunks in zip(texts, cut, strict=True)
        ]
