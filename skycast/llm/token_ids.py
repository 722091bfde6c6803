"""Token ids of whole texts, each distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

#: Letters whose lower-case form has the same length and no context, then other
#: visible characters. Words of any other shape go to the tokenizer as they are.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|*&%$#]*)")


class _Words(dict):
    """Ids by word; a word not yet known is encoded when first asked for."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self.encode(word)
        return found


class TextIds:
    """Encodes texts with a ``tokenizers`` file, without added special tokens.

    ``ids(text)`` gives the ids as little-endian unsigned 32-bit integers. A
    tokenizer that turns white space into nothing treats the words between blanks
    apart from each other, so their ids are kept and joined; texts for any other
    tokenizer are encoded whole. Up to ``keep`` words are remembered.
    """

    def __init__(self, path: str, keep: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.keep = keep
        self.by_word = _Words(self._word)
        self.by_stem = _Words(self._stem)
        self.by_rest = _Words(self._encode)
        self.apart = not self._encode(" \n") and self._encode("ab, \ncd") == self._encode("ab,") + self._encode("cd")
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(0x61, 0x100) if PLAIN_WORD.fullmatch(chr(c))]
        self.alphabet = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in letters}
        # Stems may go straight to the vocabulary if that gives what the whole tokenizer gives.
        probe = "Überprüfungen"
        self.direct = self.apart and self._stem(probe.lower()) == self._encode(probe)

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _stem(self, stem: str) -> bytes:
        return array("I", [t.id for t in self.tokenizer.model.tokenize(stem.translate(self.alphabet))]).tobytes()

    def _word(self, word: str) -> bytes:
        plain = self.direct and PLAIN_WORD.fullmatch(word)
        if not plain:
            return self._encode(word)
        return self.by_stem[plain[1].lower()] + (self.by_rest[plain[2]] if plain[2] else b"")

    def ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.apart:
            return self._encode(text)
        for known in (self.by_word, self.by_stem, self.by_rest):
            if len(known) > self.keep:
                known.clear()
        return b"".join(map(self.by_word.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def text_ids(path: str) -> TextIds:
    """The encoder of a tokenizer file, kept by the worker process."""
    return TextIds(path)
