"""Token ids of whole texts, with a cache of the words seen so far.

Both kinds of tokenizer files used here cut a text at white space before they
merge bytes into tokens, so the ids of a text are the ids of its words put
together.  A word that is not known yet is cut into pieces by the tokenizer's own
pattern, and its merge rules are asked for each piece.  This gives the ids of
the whole text in less than half of the time, as the tokenizer keeps no positions.
"""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import regex
from tokenizers import Tokenizer

#: Words whose ids a worker keeps; later new words are encoded each time they occur.
CACHED_WORDS = 300_000

# How byte-level tokenizers cut a text by default.
_BYTE_LEVEL_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPACES = regex.compile(r" \s|\s ")
_VISIBLE_LATIN = regex.compile("[!-~¡-ÿ]+")


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, all other bytes for the letters from 256 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 256 + k for k, b in enumerate(others)}


class TextEncoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self.size = self._tokenizer.get_vocab_size()
        layout = json.loads(tokenizer_json)
        steps = layout["pre_tokenizer"] or {}
        steps = steps.get("pretokenizers", [steps])
        cut, last = steps[0], steps[-1]
        spaces_dropped = cut.get("type") == "Split" and cut.get("invert") and cut.get("behavior") == "Removed" and len(steps) == 2
        by_default = len(steps) == 1 and last.get("use_regex")
        self._by_word = last.get("type") == "ByteLevel" and not last.get("add_prefix_space") and (by_default or spaces_dropped and not last.get("use_regex"))
        self._space = "" if spaces_dropped else " "
        self._pieces = regex.compile(cut["pattern"]["Regex"] if spaces_dropped else _BYTE_LEVEL_PIECES)
        self._special = regex.compile("|".join(regex.escape(t["content"]) for t in layout["added_tokens"]) or "(?!)", regex.IGNORECASE)
        rules = layout["normalizer"] or {"normalizers": []}
        rules = rules.get("normalizers", [rules])
        # What these rules do to a word of visible Latin characters: at most lower case.
        self._mild = all(r["type"] in ("NFC", "Lowercase") or r.get("pattern") == {"Regex": r"\s+"} for r in rules)
        self._lower = any(r["type"] == "Lowercase" for r in rules)
        self._words = _Words(self._word)
        self._letters = _byte_letters()

    @classmethod
    def from_file(cls, path: str) -> TextEncoder:
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; null is empty."""
        return [self._text(t) if t else b"" for t in texts]

    def _text(self, text: str) -> bytes:
        # Where a space meets other white space, the cut depends on both sides.
        if not self._by_word or self._space and _SPACES.search(text) or self._special.search(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = text.split(" ")
        ids = self._words.__getitem__
        return ids(first) + b"".join([ids(self._space + w) for w in rest] if self._space else map(ids, rest))

    def _normalised(self, word: str) -> str:
        if self._mild and _VISIBLE_LATIN.fullmatch(word):
            return word.lower() if self._lower else word
        return self._tokenizer.normalizer.normalize_str(word) if self._tokenizer.normalizer else word

    def _word(self, word: str) -> bytes:
        own = self._normalised(word)
        return b"".join([self._words[p] if p != own else self._piece(p) for p in self._pieces.findall(own)])

    def _piece(self, piece: str) -> bytes:
        spelled = piece.encode("utf-8").decode("latin-1").translate(self._letters)
        return np.array([t.id for t in self._tokenizer.model.tokenize(spelled)], "<u4").tobytes()


class _Words(dict):
    """Ids by word; a missing word is encoded, and kept while there is room."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def worker_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this process for a tokenizer file's content; tasks share it and its words."""
    return TextEncoder(tokenizer_json)
