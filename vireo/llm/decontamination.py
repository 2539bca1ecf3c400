"""Benchmark decontamination by greedy string tiling.

Windows of ``SHORTEST`` words that a text shares with a test item are the
seeds that join the two.  For each joined pair the longest common run of words
is marked in both, again and again, until no unmarked run of ``SHORTEST`` words
is left; running Karp-Rabin hashes find the runs.  The share of the item's words
that are marked decides, so a passage is caught in whatever order its parts
stand in the text.

The test items are the small side.  They are shipped to the tasks in blocks of
at most ``BLOCK_BYTES`` of text (or one item), however many blocks that takes,
so that texts never move.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vireo.functions.text import each_value

SHORTEST = 5
COVERAGE = 0.5
BLOCK_BYTES = 16 << 20
WORD = re.compile(r"\w+")
# Any odd number has an inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
MATCH = "array<struct<item:string,item_words:int,matched_words:int,tiles:int>>"


def windows(ids: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes, modulo 2^64, of all runs of ``length`` word numbers."""
    if ids.size < length:
        return np.zeros(0, np.uint64)
    powers, inverse = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(ids.size, base, np.uint64)])
                       for base in (BASE, pow(BASE, -1, 1 << 64)))
    sums = np.r_[np.uint64(0), np.add.accumulate((ids.astype(np.uint64) + np.uint64(1)) * powers[:-1])]
    # Two running sums differ by the run between them, times the power at which it begins.
    return (sums[length:] - sums[:-length]) * inverse[:ids.size - length + 1]


def tile(item: np.ndarray, text: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in item, start in text, length), longest first; number 0 never matches."""
    free_item, free_text, tiles = item > 0, text > 0, []

    def starts(ids: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        taken = np.concatenate([[0], np.cumsum(~free)])
        at = np.flatnonzero(taken[length:] == taken[:-length]) if ids.size >= length else np.zeros(0, np.int64)
        return at, windows(ids, length)[at]

    def common(length: int):
        a, in_item = starts(item, free_item, length)
        b, in_text = starts(text, free_text, length)
        a = a[np.isin(in_item, in_text)]
        return (a, b[np.isin(in_text, in_item)]) if a.size else None

    most = min(item.size, text.size)
    while most >= shortest and common(shortest):
        low, high = shortest, most
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if common(middle) else (low, middle - 1)
        before, (in_item, in_text) = len(tiles), common(low)
        for a in in_item.tolist():
            if free_item[a:a + low].all():
                for b in in_text[text[in_text] == item[a]].tolist():
                    if free_text[b:b + low].all() and np.array_equal(item[a:a + low], text[b:b + low]):
                        tiles.append((a, b, low))
                        free_item[a:a + low] = free_text[b:b + low] = False
                        break
        # Only equal hashes of different runs leave a length without a tile.
        most = low if len(tiles) > before else low - 1
    return tiles


@dataclass
class TestItems:
    """One block of test items, ready to be searched for: word numbers, items and sorted seeds."""

    numbers: dict[str, int]
    keys: list
    items: list[np.ndarray]
    seeds: np.ndarray
    owners: np.ndarray
    filter: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple], shortest: int) -> TestItems:
        numbers: dict[str, int] = {}
        items = [np.array([numbers.setdefault(w, len(numbers) + 1) for w in WORD.findall((text or "").lower())], np.int64)
                 for _, text in rows]
        seeds = [np.unique(windows(ids, shortest)) for ids in items]
        owners = np.repeat(np.arange(len(items)), [s.size for s in seeds])
        seeds = np.concatenate([np.zeros(0, np.uint64), *seeds])
        order = np.argsort(seeds, kind="stable")
        seen = np.zeros(1 << 22, bool)
        seen[seeds >> np.uint64(42)] = True
        return cls(numbers, [key if key is None else str(key) for key, _ in rows], items, seeds[order], owners[order], seen)

    def matches(self, text: str, shortest: int, coverage: float) -> list[dict]:
        """The items of which the text holds at least the share ``coverage``."""
        number = self.numbers.get
        ids = np.array([number(w, 0) for w in WORD.findall(text.lower())], np.int64)
        hashes = windows(ids, shortest)
        at = np.flatnonzero(self.filter[hashes >> np.uint64(42)])
        first, last = (np.searchsorted(self.seeds, hashes[at], side) for side in ("left", "right"))
        at, first, last = (x[last > first] for x in (at, first, last))
        if not at.size:
            return []
        # Only words inside a seed can be part of a tile.
        edge = np.zeros(ids.size + 1, np.int64)
        np.add.at(edge, at, 1)
        np.add.at(edge, at + shortest, -1)
        ids = np.where(np.cumsum(edge[:-1]) > 0, ids, 0)
        ids = ids[(ids > 0) | np.concatenate([[False], ids[:-1] > 0])]
        spans = np.unique(np.stack([first, last], 1), axis=0)
        found = []
        for k in np.unique(np.concatenate([self.owners[a:b] for a, b in spans])).tolist():
            item = self.items[k]
            tiles = tile(item, ids, shortest)
            marked = sum(length for _, _, length in tiles)
            if marked >= coverage * item.size:
                found.append({"item": self.keys[k], "item_words": item.size, "matched_words": marked, "tiles": len(tiles)})
        return found


def test_blocks(benchmark: DataFrame, id_col: str, text_col: str, shortest: int = SHORTEST,
                block_bytes: int = BLOCK_BYTES) -> list[Broadcast]:
    """The test items as broadcast blocks of about ``block_bytes`` of text each."""
    items = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    of = F.pmod(F.xxhash64("id", "text"), F.lit(max(1, blocks)))
    return [items.sparkSession.sparkContext.broadcast(
        TestItems.of(sorted(map(tuple, items.where(of == b).collect()), key=str), shortest)) for b in range(blocks)]


def matches(text: Column, block: Broadcast, shortest: int = SHORTEST, coverage: float = COVERAGE) -> Column:
    """The items of one block that a text contains: their ids as text, words, marked words and tiles."""
    kind = pa.list_(pa.struct([("item", pa.string())] + [(n, pa.int32()) for n in ("item_words", "matched_words", "tiles")]))

    @F.arrow_udf(MATCH)
    def search(texts: pa.Array) -> pa.Array:
        items = block.value
        return pa.array([items.matches(t or "", shortest, coverage) for t in each_value(texts)], kind)
    return search(text)


def contaminated(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id: str = "item_id", item_text: str = "text", shortest: int = SHORTEST,
                 coverage: float = COVERAGE) -> DataFrame:
    """One row per document and test item it contains: ids, item_words, matched_words, tiles, coverage.

    Words are runs of letters, digits and underscores in any case.  Items of
    fewer than ``shortest`` words match nothing, and neither do null or empty
    texts.  Repeated documents or items give repeated rows.  Without test items
    there are no rows.  Where both ids have the same name, the item's gets
    ``item_`` before it.
    """
    out, kind = None, benchmark.schema[item_id].dataType
    item_name = f"item_{item_id}" if item_id == id_col else item_id
    for block in test_blocks(benchmark, item_id, item_text, shortest):
        found = (documents.select(F.col(id_col), F.explode(matches(F.col(text_col), block, shortest, coverage)).alias("m"))
                 .select(id_col, F.col("m.item").cast(kind).alias(item_name), "m.item_words", "m.matched_words",
                         "m.tiles", (F.col("m.matched_words") / F.col("m.item_words")).alias("coverage")))
        out = found if out is None else out.unionByName(found)
    if out is None:
        kinds = ", ".join(f"`{c}` {t.simpleString()}" for c, t in (
            (id_col, documents.schema[id_col].dataType), (item_name, kind)))
        out = documents.sparkSession.createDataFrame(
            [], f"{kinds}, item_words int, matched_words int, tiles int, coverage double")
    return out


def decontaminate(documents: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id",
                  item_text: str = "text", shortest: int = SHORTEST, coverage: float = COVERAGE) -> DataFrame:
    """The documents that contain no test item, with all their columns."""
    for block in test_blocks(benchmark, item_id, item_text, shortest):
        documents = documents.where(F.size(matches(F.col(text_col), block, shortest, coverage)) == 0)
    return documents
