"""Near-duplicate texts by SimHash, searched through the anchors of a covering code.

A text's 64-bit fingerprint takes each bit by majority over the hashes of its
word shingles.  Two fingerprints that differ in at most three bits differ in at
most one bit of their upper or of their lower half.  The anchors of a half are
the words of a code that covers all 32-bit values within radius 1: the perfect
(31, 26) Hamming code beside one free bit.  Every fingerprint goes to each
anchor within that radius plus the one differing bit, so two linked fingerprints
always meet at the anchor nearest to either, and are compared there in full.

Equal fingerprints are one vertex from the start, so large groups of exact
copies cost nothing.  A crowded anchor is compared in tiles of bounded size, and
a tile returns a spanning set of its links, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vireo.functions.text import each_value
from vireo.operators.graph import connected_components
from vireo.session import reliable

SHINGLE = 3
MAX_BITS = 3
SEED = 42
# Fingerprints of one anchor that are compared in one piece.
TILE = 2048


def text_fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit integer; 0 for a text without words.

    Words are runs of bytes other than ASCII white space, lower-cased in A-Z.
    Repeated shingles count again; a text with fewer words than a shingle is
    one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    ones, total = np.zeros(64, np.int64), len(words) - shingle + 1
    for at in range(0, total, 1 << 16):
        part = words[at:at + (1 << 16) + shingle - 1]
        hashes = [xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in zip(*(part[i:] for i in range(shingle)))]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """:func:`text_fingerprint` as a column; a null text counts as a text without words."""
    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t or b"", shingle) for t in each_value(texts.cast(pa.binary()))], pa.int64())
    return hashed(text)


def _syndrome(half: Column) -> Column:
    """Position (1 to 31) of the bit that separates a half from its nearest anchor, 0 for an anchor."""
    total = F.lit(0)
    for k in range(5):
        checked = sum(1 << i for i in range(1, 32) if i >> k & 1)
        total = total + F.shiftleft(F.bit_count(half.bitwiseAND(F.lit(checked))) % 2, k)
    return total


def _steps(syndrome: int) -> list[int]:
    """Bit changes that lead to every anchor within two bits, the nearest anchor first; bit 0 is the free one."""
    near = 1 << syndrome if syndrome else 0
    return [near, near | 1] + [1 << i | 1 << (i ^ syndrome) for i in range(1, 32) if syndrome and i < i ^ syndrome]


def anchors(fingerprints: DataFrame) -> DataFrame:
    """Send each ``fp`` to the anchors of both halves: fp, anchor, home (it is the nearest anchor)."""
    steps = F.array(*[F.array(*[F.lit(s).cast("long") for s in _steps(k)]) for k in range(32)])
    low = F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF))
    halves = F.explode(F.array(F.struct(F.lit(0).alias("side"), low.alias("half")),
                               F.struct(F.lit(1).alias("side"), F.shiftrightunsigned("fp", 32).alias("half"))))
    return (fingerprints.select("fp", halves.alias("h")).select("fp", "h.side", "h.half")
            .select("fp", "side", "half", F.posexplode(F.element_at(steps, _syndrome(F.col("half")) + 1)).alias("nth", "step"))
            .select("fp", (F.col("half").bitwiseXOR(F.col("step")) * 2 + F.col("side")).alias("anchor"),
                    (F.col("nth") == 0).alias("home")))


def spanning_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the same members as all pairs within ``max_bits`` would, one fewer than members at most."""
    rest, links = np.unique(members).view(np.uint64), []
    while rest.size > 1:
        root, front, rest = int(rest[:1].view(np.int64)[0]), rest[:1], rest[1:]
        while front.size and rest.size:
            near = np.zeros(rest.size, bool)
            for at in range(0, front.size, 256):
                near |= (np.bitwise_count(front[at:at + 256, None] ^ rest) <= max_bits).any(0)
            front, rest = rest[near], rest[~near]
            links += [(root, x) for x in front.view(np.int64).tolist()]
    return links


def links(fingerprints: DataFrame, max_bits: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """Links (src, dst) that connect the distinct ``fp`` values exactly as all pairs within ``max_bits`` would."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the anchors find fingerprints that differ in at most three bits")
    sent = anchors(fingerprints)
    # Anchors where at least one fingerprint is at home and another one came.
    busy = (sent.groupBy("anchor").agg(F.count("*").alias("n"), F.max("home").alias("used"))
            .where("used and n > 1").select("anchor", F.ceil(F.col("n") / tile).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda i: F.struct(F.least(i, F.col("part")).alias("i"), F.greatest(i, F.col("part")).alias("j")))
    grouped = (sent.join(busy, "anchor").withColumn("part", part)
               .select("anchor", "fp", F.explode(tiles).alias("tile"))
               .groupBy("anchor", "tile").agg(F.collect_list("fp").alias("members")))

    @F.arrow_udf("array<struct<src:long,dst:long>>")
    def compared(groups: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("src", pa.int64()), ("dst", pa.int64())]))
        ends, values = groups.offsets.to_numpy(), groups.values.to_numpy()
        found = []
        for a, b in zip(ends[:-1], ends[1:]):
            if b - a == 2:
                x, y = int(values[a]), int(values[a + 1])
                near = x != y and ((x ^ y) & 0xFFFFFFFFFFFFFFFF).bit_count() <= max_bits
                found.append([(x, y)] if near else [])
            else:
                found.append(spanning_links(values[a:b], max_bits))
        return pa.array([[{"src": x, "dst": y} for x, y in pairs] for pairs in found], kind)

    return grouped.select(F.explode(compared("members")).alias("link")).select("link.*").distinct()


def near_duplicates(documents: DataFrame, id_col: str, text_col: str, shingle: int = SHINGLE,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Group texts whose fingerprints are linked, directly or through others.

    Returns one row per document: ``id_col``, fingerprint (16 hex digits) and
    component_id, the smallest id of its group.  Null and empty texts have
    fingerprint zero and are linked like any other.  A group whose ids are all
    null has a null component_id.  An empty table gives no rows.
    """
    marked = reliable(documents.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fp")))
    distinct = reliable(marked.groupBy("fp").agg(F.min("id").alias("first")))
    joined = connected_components(reliable(links(distinct.select("fp"), max_bits)))
    vertices = (distinct.join(joined.withColumnRenamed("vertex", "fp"), "fp", "left")
                .withColumn("component", F.coalesce("component", "fp")))
    least = vertices.groupBy("component").agg(F.min("first").alias("component_id"))
    labelled = vertices.join(least, "component").select("fp", "component_id")
    return marked.join(labelled, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
