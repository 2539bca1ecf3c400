"""Byte-level BPE: encoding with the tokenizers library, decoding and character offsets.

A ranks file lists byte strings in merge order.  The tokenizer built from it
works on printable stand-ins for bytes; decoding goes back through the same
table, so characters that are split over several tokens come out whole.

Token ids travel as packed little-endian 32-bit integers, which Spark can hash
and measure without unpacking; :func:`unpacked` turns them into arrays.
"""

from __future__ import annotations

import base64
import json
import re
from array import array
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vireo.functions.text import each_value

# How texts fall into pieces that are merged separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space after anything but white space in Unicode's sense.  No piece of a tokenizer goes on from a word into white space.
CUT = re.compile("(?<=[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]) ")
# ASCII punctuation but the apostrophe: pieces of a tokenizer end between letters and these.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# Encoded words a Python worker remembers, those it keeps when they get too many, and the longest it remembers.
REMEMBERED, KEPT, LONGEST = 500_000, 400_000, 40


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ids from a ranks file: a base64 string and a number per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}


def tokenizer_json(ranks: dict[bytes, int], pattern: str = PATTERN) -> str:
    """The definition of a tokenizer that merges by rank within the pieces of ``pattern``."""
    character = byte_characters()
    shown = lambda token: "".join(character[b] for b in token)
    merges = [[shown(token[:i]), shown(token[i:])] for token in sorted(ranks, key=ranks.get) if len(token) > 1
              for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    model = {"type": "BPE", "vocab": {shown(t): rank for t, rank in ranks.items()}, "merges": merges, "ignore_merges": True}
    pieces = {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Isolated", "invert": False}
    stand_ins = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}
    return json.dumps({"version": "1.0", "added_tokens": [], "model": model,
                       "pre_tokenizer": {"type": "Sequence", "pretokenizers": [pieces, stand_ins]}})


class WordEncoder(dict):
    """Encodes texts word by word; holds the packed ids of the words it has seen, each with a space before it.

    That gives the ids of the whole text for every tokenizer whose pieces end
    before white space, between a line break and what follows it, and between
    letters and punctuation.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.marks = lru_cache(maxsize=10_000)(self.ids)
        self.opening = lru_cache(maxsize=50_000)(self.first_in_line)
        # What the tokenizer makes of a space and of capitals before it merges.
        normalizer, self.merge = self.tokenizer.normalizer, self.tokenizer.model.tokenize
        shown = self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(" A") if normalizer else " A")[0][0]
        self.space, self.lower = shown[:-1], shown[-1] == "a"
        stand_in = byte_characters()
        self.shown = {code: "".join(stand_in[b] for b in chr(code).encode()) for code in range(128, 256)}

    def ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def merged(self, letters: str, before: str) -> bytes:
        """The ids of a single piece: Latin-1 letters behind ``before``."""
        piece = letters.lower() if self.lower else letters
        return array("I", [t.id for t in self.merge(before + (piece if piece.isascii() else piece.translate(self.shown)))]).tobytes()

    def first_in_line(self, word: str) -> bytes:
        """The ids of a word that has no space before it."""
        letters = word.rstrip(MARKS)
        if letters.isalpha() and max(letters) < "\u0100":
            return self.merged(letters, "") + (self.marks(word[len(letters):]) if len(letters) < len(word) else b"")
        return self.ids(word)

    def learn(self, word: str) -> bytes:
        letters = word.rstrip(MARKS)
        if word.isascii() and word.isalpha():
            packed = self.merged(word, self.space)
        elif "\n" in word:
            first, *lines = word.split("\n")
            if all(part and part == part.strip() for part in (first, *lines)):
                # Hardly any two words meet twice at the end of a line, so the pair is not remembered.
                line_break = self.marks("\n")
                return self[first] + b"".join([line_break + (self.opening if len(line) <= LONGEST else self.ids)(line) for line in lines])
            packed = self.ids(" " + word)
        elif not letters.isalpha() or max(letters) > "\u024f" or "\u0130" in letters:
            packed = self.ids(" " + word)
        elif len(letters) < len(word):
            packed = self[letters] + self.marks(word[len(letters):])
        else:
            packed = self.merged(word, self.space) if max(word) < "\u0100" else self.ids(" " + word)
        if len(word) <= LONGEST and not word[-1:].isspace() and word:
            if len(self) >= REMEMBERED:
                # Frequent words are met early, so most of them are among the first.
                first_met = dict(islice(self.items(), KEPT))
                self.clear()
                self.update(first_met)
            self[word] = packed
        return packed

    def __missing__(self, word: str) -> bytes:
        if not word or word[-1].isspace():
            raise ValueError("white space in a row")
        return self.learn(word)

    def __call__(self, text: str) -> bytes:
        """The ids of a text as packed little-endian 32-bit integers."""
        try:
            first, *words = text.split(" ")
            return self.ids(first) + b"".join(map(self.__getitem__, words))
        except ValueError:
            # A run of white space must stay in one piece: cut only before it.
            first, *words = CUT.split(text)
            return self.ids(first) + b"".join([self.get(word) or self.learn(word) for word in words])


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker and tokenizer, so that its words last from batch to batch."""
    return WordEncoder(definition)


def shared_tokenizer(spark: SparkSession, ranks_path: str, pattern: str = PATTERN) -> tuple[Broadcast, Broadcast]:
    """The tokenizer's definition and its byte strings by id, as broadcasts; both are as large as the ranks file."""
    ranks = read_ranks(ranks_path)
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return spark.sparkContext.broadcast(tokenizer_json(ranks, pattern)), spark.sparkContext.broadcast(table)


def encode(text: Column, definition: Broadcast) -> Column:
    """Packed token ids of a text, without special tokens; null and empty texts have none."""
    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        one = encoder(definition.value)
        return pa.array([one(t) if t else b"" for t in each_value(texts)], pa.binary())
    return encoded(text)


def decode(ids: Column, table: Broadcast) -> Column:
    """The bytes that packed ids stand for; any run of ids can be decoded, also one that ends inside a character."""
    @F.arrow_udf("binary")
    def decoded(packed: pa.Array) -> pa.Array:
        token = table.value.__getitem__
        return pa.array([b"".join(map(token, memoryview(p or b"").cast("I"))) for p in packed.to_pylist()], pa.binary())
    return decoded(ids)


def unpacked(ids: Column) -> Column:
    """Packed ids as an array of integers."""
    @F.arrow_udf("array<int>")
    def listed(packed: pa.Array) -> pa.Array:
        # The bytes of a column lie one after the other, so they are read as numbers where they are.
        packed = packed.fill_null(b"")
        _, ends, held = packed.buffers()
        ends = np.frombuffer(ends, np.int32, len(packed) + 1, 4 * packed.offset) // 4 if len(packed) else np.zeros(1, np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(held or b"", "<i4", ends[-1])))
    return listed(ids)


def character_starts(text: str, lengths: np.ndarray) -> np.ndarray:
    """The character in which each token begins, for tokens of so many bytes; parts of one character share it."""
    starts = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
    return (np.cumsum(starts) - 1)[np.cumsum(lengths) - lengths]


def offsets(text: Column, ids: Column, table: Broadcast) -> Column:
    """For each token of a text the place of its first character, from 0."""
    @F.arrow_udf("array<int>")
    def placed(texts: pa.Array, packed: pa.Array) -> pa.Array:
        size = np.array([len(token) for token in table.value], np.int64)
        return pa.array([character_starts(t or "", size[np.frombuffer(p or b"", "<u4")]).astype(np.int32)
                         for t, p in zip(texts.to_pylist(), packed.to_pylist())], pa.list_(pa.int32()))
    return placed(text, ids)
