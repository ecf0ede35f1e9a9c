"""Token ids of whole texts by the ``tokenizers`` library, with repeated words encoded once.

Such a tokenizer never joins characters across a space that starts a run of
white space, so a text's ids are those of its words, each with the space before
it. A bounded dictionary keeps the ids of words seen. New words of Latin letters
go straight to the tokenizer's BPE model, others through the whole tokenizer.
Texts that this doesn't fit (they hold a special token, repeated spaces or
unusual separators) are encoded whole.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from pathlib import Path

from tokenizers import Tokenizer

#: Separators that libraries class differently, and marks that join the character before them.
UNUSUAL = re.compile("[\x1c-\x1f\u0300-\u036f\u180e\u200b\u2060\ufeff]")
#: White space other than the space and the line feed.
OTHER_SPACE = re.compile("[\t\v-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Letters that Unicode normal form C and lower-casing treat one by one.
LATIN = re.compile("[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u0148\u014a-\u017e]+")
#: Punctuation that may follow a word; the apostrophe starts tokens of its own.
MARKS = ".,;:!?%&*#$|"
#: Words kept per Python worker, about 170 MB.
WORDS = 800_000


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON, read where the job starts and sent along with the tasks."""
    return Path(path).read_text(encoding="utf-8")


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE alphabet: printable bytes stand for themselves, the others for code points from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Words(dict):
    """Ids of words as little-endian unsigned 32-bit integers, found when first asked for.

    Where a tokenizer counts spaces, a word stands for itself with the space
    before it, and a carriage return at its start says that there is none.
    """

    def __init__(self, tokenizer: Tokenizer, spaces: bool) -> None:
        super().__init__()
        self.tokenizer, self.model, self.spaces = tokenizer, tokenizer.model, spaces
        self.letters = _byte_letters()

    def ids(self, word: str) -> list[int]:
        """Ids of a word, found anew."""
        text = word[1:] if word[:1] == "\r" else " " * self.spaces + word
        if not LATIN.fullmatch(word.lstrip("\r")):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        # the tokenizer doesn't split this before its BPE model
        letters = (text if self.spaces else text.lower()).encode().decode("latin-1").translate(self.letters)
        return [t.id for t in self.model.tokenize(letters)]

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(MARKS)
        if core != word and LATIN.fullmatch(core.lstrip("\r")):
            found = self[core] + self["\r" + word[len(core):]]
        else:
            found = array("I", self.ids(word)).tobytes()
        self[word] = found
        return found


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without adding special tokens."""

    def __init__(self, spec: str) -> None:
        options = json.loads(spec)
        self.tokenizer = Tokenizer.from_str(spec)
        self.special = [t["content"] for t in options["added_tokens"]]
        self.spaces = options["normalizer"] is None  # else the tokenizer drops white space
        self.words = Words(self.tokenizer, self.spaces)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; none for null."""
        if not text:
            return b""
        if UNUSUAL.search(text) or any(s in text for s in self.special) or self.spaces and (
                "  " in text or "\n " in text or "\n\n\n" in text or text[-1] in " \n" or OTHER_SPACE.search(text)):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self.words) > WORDS:
            self.words.clear()
        words = ("\r" + text.replace("\n", " \r\n \r")).split(" ") if self.spaces else text.split()
        return b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=1)
def encoder(spec: str) -> Encoder:
    """One encoder per Python worker, kept between its tasks."""
    return Encoder(spec)
