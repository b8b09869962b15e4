"""Token ids of whole texts from a word tokenizer that drops white space.

Such a tokenizer never joins characters across white space, so the ids of a
text are the ids of its space-separated words in order.  Each distinct word is
encoded once and kept.  Words of Latin letters and ASCII signs are merged in
bulk; all others go through the tokenizer itself.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import regex
from tokenizers import Tokenizer

from ringfence.llm.byte_pairs import BytePairEncoder

#: Code points below this are encoded in bulk: Basic Latin to Latin Extended-B.
_LATIN_END = "ɐ"


class WordTokenizer:
    """Encodes texts into little-endian unsigned 32-bit token ids.

    The file describes a tokenizer that composes characters, lowers case, drops
    white space, splits by one pattern and merges byte-level symbols.
    """

    def __init__(self, path: str, max_words: int = 600_000):
        self._tokenizer = Tokenizer.from_file(path)
        # The strings of special tokens are ordinary text in a document.
        self._tokenizer.encode_special_tokens = True
        self._merges = BytePairEncoder.from_tokenizer_file(path)
        with open(path, encoding="utf-8") as file:
            splits = json.load(file)["pre_tokenizer"]["pretokenizers"]
        self._pattern = regex.compile(next(s["pattern"]["Regex"] for s in splits if s["type"] == "Split"))
        self._max_words = max_words
        self._ids: dict[str, bytes] = {"": b""}
        self._parts: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if max(len(self._ids), len(self._parts)) > self._max_words:
            self.forget()
        known = self._ids
        missing: set[str] = set()
        for words in split:
            missing.update(words)
        missing.difference_update(known)
        self._learn(missing)
        return [b"".join([known[word] for word in words]) for words in split]

    def forget(self) -> None:
        """Free the memory of words encoded so far."""
        self._ids, self._parts = {"": b""}, {"": b""}

    def _learn(self, words: set[str]) -> None:
        parts = self._parts
        forms: dict[str, list[str]] = {}
        for word in words:
            if word.isascii():
                plain = word.lower()
            elif max(word) < _LATIN_END:
                plain = unicodedata.normalize("NFC", word).lower()
            else:
                ids = self._tokenizer.encode(word, add_special_tokens=False).ids
                self._ids[word] = np.array(ids, dtype="<u4").tobytes()
                continue
            if plain.isalpha():
                forms[word] = [plain]
            elif plain[-1] in ".," and plain[:-1].isalpha():
                forms[word] = [plain[:-1], plain[-1]]
            else:
                forms[word] = self._pattern.findall(plain)
        todo = list({part for form in forms.values() for part in form}.difference(parts))
        parts.update(zip(todo, self._merges.encode([part.encode() for part in todo])))
        for word, form in forms.items():
            self._ids[word] = parts[form[0]] if len(form) == 1 else b"".join([parts[part] for part in form])
