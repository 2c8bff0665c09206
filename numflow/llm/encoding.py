"""Token ids of many texts, encoding each word that a worker meets once.

The public tokenizers used here split a text before a blank that follows a non-blank, and between a letter and
a punctuation mark, before they merge anything. So the ids of a text are those of its words in a row, each
taken with the blank before it, and a worker remembers them. Texts for which this does not hold, because they
contain a special string of the vocabulary, are encoded whole.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

from tokenizers import Tokenizer

#: Words that a worker remembers before it starts afresh.
KNOWN_WORDS = 600_000
#: Longer words are not remembered.
KNOWN_CHARS = 64

#: Unicode's white space, which differs from Python's \s in the separators U+001C to U+001F.
_BLANKS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = re.compile(f"[{_BLANKS}]*[^{_BLANKS}]+|[{_BLANKS}]+")
_TWO_BLANKS = re.compile(f"[{_BLANKS}]{{2}}")
_LETTERS = re.compile("[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it can be seen, else one from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in seen]
    return {x: chr(x) for x in seen} | {x: chr(256 + k) for k, x in enumerate(hidden)}


class _Words(dict):
    """Ids of words as unsigned 32-bit integers; an unknown word is encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer, before: str) -> None:
        self.tokenizer, self.before = tokenizer, before
        self.letters = _byte_letters()
        self.mark = before.translate(self.letters)
        self.form = next((form for form in (str, str.lower) if self._agrees(form)), None)

    def _agrees(self, form) -> bool:
        """Whether the vocabulary's model gives the tokenizer's ids for plain words in this form."""
        self.form = form
        samples = ("Token", "straße", "Éclairs", "antidisestablishment", "q")
        for keep in (True, False):
            self.keep = keep
            if all(self._merge(x) == self._whole(self.before + x) for x in samples):
                return True
        return False

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _merge(self, word: str) -> bytes:
        text = self.form(word)
        if not text.isascii():
            text = text.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(self.mark + text if self.keep else text)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(string.punctuation)
        if self.form is None or not _LETTERS.fullmatch(stem):
            ids = self._whole(self.before + word)
        elif len(stem) == len(word):
            ids = self._merge(word)
        else:
            ids = self[stem] + self._tail(word[len(stem) :])
        if len(word) <= KNOWN_CHARS:
            self[word] = ids
        return ids

    @lru_cache(maxsize=4096)
    def _tail(self, marks: str) -> bytes:
        return self._whole(marks)

    __hash__ = object.__hash__


class Encoder:
    """One vocabulary with the ids of the words seen lately."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.first, self.later = _Words(self.tokenizer, ""), _Words(self.tokenizer, " ")

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; a null text has none."""
        for text in texts:
            if not text:
                yield b""
            elif any(x in text for x in self.special):
                yield self.first._whole(text)
            elif _TWO_BLANKS.search(text):
                yield b"".join(map(self.first.__getitem__, _WORDS.findall(text)))
            else:
                yield self.first["\n"].join(map(self._line, text.split("\n")))
            for known in (self.first, self.later):
                if len(known) > KNOWN_WORDS:
                    known.clear()

    def _line(self, text: str) -> bytes:
        """Ids of a line whose words have one blank between them."""
        head, *words = text.split(" ")
        return self.first[head] + b"".join(map(self.later.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    return Encoder(path)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names on every machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
