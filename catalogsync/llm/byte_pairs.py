"""Files of byte-level BPE tokenizers, and the units in which texts can be looked up.

``split`` cuts a text where a token always ends: before a space that a visible character follows.
Tokens of a unit don't depend on its neighbours, so what is known of a unit can be kept.
"""

from __future__ import annotations

import json
import re
import struct
from dataclasses import dataclass
from functools import cached_property

import regex
import tiktoken

#: The splitting rule of byte-level BPE files, with white space as Unicode defines it.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BEFORE_WORD, BEFORE_SPACE = re.compile(r" (?=\S)"), re.compile(r" (?!\S)")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in such files: printable ones stand for themselves, the
    others for the letters from 256 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a ``tokenizers`` JSON file, read once and shipped to the tasks."""

    content: str

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        with open(path, encoding="utf-8") as f:
            return cls(f.read())

    @cached_property
    def parsed(self) -> dict:
        data = json.loads(self.content)
        pre = data["pre_tokenizer"] or {}
        if data["model"]["type"] != "BPE" or pre.get("type") != "ByteLevel" or data["normalizer"] or pre["add_prefix_space"]:
            raise ValueError("not a plain byte-level BPE file")
        return data

    @cached_property
    def ranks(self) -> dict[tuple[str, str], int]:
        """The order in which pairs of symbols are merged."""
        merges = self.parsed["model"]["merges"]
        return {tuple(m.split(" ")) if isinstance(m, str) else tuple(m): i for i, m in enumerate(merges)}

    @cached_property
    def special(self) -> re.Pattern | None:
        """Matches the strings that stand for one special token each."""
        names = [t["content"] for t in self.parsed["added_tokens"]]
        return re.compile("|".join(map(re.escape, sorted(names, key=len, reverse=True)))) if names else None


class UnitIds(dict):
    """The ids of units that follow a space, as little-endian 32-bit numbers. One is shipped empty to
    each Python worker, which keeps what it learns from task to task."""

    #: Units remembered, and the longest of them.
    kept, kept_length = 1_000_000, 64

    def __init__(self, file: TokenizerFile):
        super().__init__()
        self.file = file

    def __reduce__(self):
        return UnitIds, (self.file,)

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """The same vocabulary for a faster library, which merges by id: ids must follow the merges."""
        vocabulary, letters = self.file.parsed["model"]["vocab"], {c: b for b, c in byte_letters().items()}
        special = {t["content"]: t["id"] for t in self.file.parsed["added_tokens"]}
        merged = [vocabulary[a + b] for a, b in self.file.ranks]
        if merged != sorted(merged) or merged and merged[0] < 256:
            raise ValueError("the ids of this file don't follow the order of its merges")
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        return tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def __missing__(self, unit: str) -> bytes:
        ids = self.ordinary(" " + unit)
        if len(unit) <= self.kept_length:
            if len(self) >= self.kept:
                self.clear()
            self[unit] = ids
        return ids

    def ordinary(self, text: str) -> bytes:
        ids = self.encoding.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def ids(self, text: str) -> bytes:
        """All ids of a text; strings of special tokens become these tokens."""
        special, out, end = self.file.special, [], 0
        for match in special.finditer(text) if special else ():
            first, rest = split(text[end:match.start()])
            out += [self.ordinary(first), *map(self.__getitem__, rest), self.special_id(match[0])]
            end = match.end()
        first, rest = split(text[end:])
        return b"".join([*out, self.ordinary(first), *map(self.__getitem__, rest)])

    def special_id(self, name: str) -> bytes:
        return struct.pack("<I", self.encoding.encode_single_token(name))


def split(text: str) -> tuple[str, list[str]]:
    """The text before the first such space, and the units after each."""
    # Most texts have no space before white space and can be cut at every space.
    first, *rest = BEFORE_WORD.split(text) if BEFORE_SPACE.search(text) else text.split(" ")
    return first, rest
