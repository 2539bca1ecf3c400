"""Locality-sensitive hashing: min-hash and random-hyperplane signatures, band joins.

Signatures are computed with one grouped aggregate of fixed hash
expressions (partial aggregation handles hot sets), candidates come from an
equi-join on (band, band value), and every candidate is scored exactly, so
precision is always 1; only recall is approximate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vireo.functions.hashing import MERSENNE_31, affine_mod, md5_prefix_hash, minhash_coefficients
from vireo.operators.setjoin import pair_overlap, set_sizes, similarity


def _token_residue(token: Column, numeric: bool) -> Column:
    """Token as an integer in [0, p): the id itself for integers, an MD5 prefix for text."""
    base = token if numeric else md5_prefix_hash(token)
    return F.pmod(base, F.lit(MERSENNE_31))


def minhash_signatures(tokens: DataFrame, n_hashes: int = 100,
                       coefficients: list[tuple[int, int]] | None = None) -> DataFrame:
    """``signature[i] = min over tokens u of (a_i * x(u) + b_i) mod p`` per set.

    x(u) is the token mod p for integer tokens and its MD5 prefix mod p for
    text tokens; the coefficients are fixed (by default ``minhash_coefficients``).
    Returns set_id, signature ARRAY<BIGINT>.
    """
    numeric = isinstance(tokens.schema["token"].dataType, (T.LongType, T.IntegerType, T.ShortType))
    x = _token_residue(F.col("token"), numeric)
    aggs = [F.min(affine_mod(F.col("x"), a, b, MERSENNE_31)).alias(f"h{i}")
            for i, (a, b) in enumerate(coefficients or minhash_coefficients(n_hashes))]
    return (tokens.select("set_id", x.alias("x")).groupBy("set_id").agg(*aggs)
            .select("set_id", F.array(*[F.col(f"h{i}") for i in range(len(aggs))]).alias("signature")))


def independent_minhash_signatures(tokens: DataFrame, n_hashes: int = 100) -> DataFrame:
    """Min-hash signatures under ``n_hashes`` independent seeded 64-bit hashes.

    ``signature[i]`` is the minimum of xxhash64(token, i) over the set.  The
    affine family of :func:`minhash_signatures` multiplies one base hash by
    (i + 1), so its rows are strongly correlated; banding needs independent
    rows for the miss probability (1 - s^rows)^bands to hold.
    """
    aggs = [F.min(F.xxhash64(F.col("token"), F.lit(i))).alias(f"h{i}") for i in range(n_hashes)]
    return (tokens.groupBy("set_id").agg(*aggs)
            .select("set_id", F.array(*[F.col(f"h{i}") for i in range(n_hashes)]).alias("signature")))


def band_candidates(signatures: DataFrame, bands: int = 25, rows: int = 4) -> DataFrame:
    """Pairs set_a < set_b whose signatures agree on every row of at least one band.

    Returns set_a, set_b, n_bands (number of agreeing bands).
    """
    banded = signatures.select(
        "set_id",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                                 lambda k: F.slice("signature", k * rows + 1, rows))).alias("band", "key"))
    banded = banded.withColumn("bucket", F.xxhash64("key"))
    a = banded.select(F.col("set_id").alias("set_a"), "band", "bucket", F.col("key").alias("key_a"))
    b = banded.select(F.col("set_id").alias("set_b"), "band", "bucket", F.col("key").alias("key_b"))
    pairs = (a.join(b, ["band", "bucket"])
             .where((F.col("set_a") < F.col("set_b")) & (F.col("key_a") == F.col("key_b"))))
    return pairs.groupBy("set_a", "set_b").agg(F.count(F.lit(1)).cast("int").alias("n_bands"))


def minhash_join(tokens: DataFrame, measure: str = "jaccard", threshold: float = 0.5,
                 bands: int = 25, rows: int = 4) -> DataFrame:
    """Approximate similarity self-join: min-hash band candidates, exact verification.

    For Jaccard a pair of similarity s is found with probability
    1 - (1 - s^rows)^bands.  For cosine over binary vectors the join bands
    for Jaccard >= threshold^2, which every pair with cosine >= threshold
    satisfies, so the miss bound of the Jaccard case applies at s = t^2.
    Returns set_a, set_b, n_a, n_b, overlap, similarity for pairs at or
    above the threshold.
    """
    sizes = set_sizes(tokens)
    cands = band_candidates(independent_minhash_signatures(tokens, bands * rows), bands, rows)
    scored = pair_overlap(cands.select("set_a", "set_b"), tokens, sizes)
    scored = scored.withColumn("similarity", similarity(measure, F.col("overlap"), F.col("n_a"), F.col("n_b")).cast("double"))
    return scored.where(F.col("similarity") >= F.lit(float(threshold)))


def hyperplane_signatures(tokens: DataFrame, bits: int = 20) -> DataFrame:
    """Random-hyperplane (sign) signature of each set's binary vector.

    For token u let h(u) be the first 15 hex digits of MD5 of its text;
    w_j(u) = +1 when bit j of h(u) is set, else -1.  Bit j of the signature
    is 1 when sum of w_j over the set is >= 0.  Returns set_id, signature.
    """
    if bits > 60:
        raise ValueError("at most 60 hyperplanes come from one 60-bit hash")
    h = md5_prefix_hash(F.col("token"))
    sums = [F.sum(F.when(F.shiftright(F.col("h"), j).bitwiseAND(F.lit(1)) == 1, 1).otherwise(-1)).alias(f"s{j}")
            for j in range(bits)]
    agg = tokens.select("set_id", h.alias("h")).groupBy("set_id").agg(*sums)
    sig = sum((F.when(F.col(f"s{j}") >= 0, F.lit(1 << j)).otherwise(F.lit(0)).cast("bigint")
               for j in range(bits)), F.lit(0).cast("bigint"))
    return agg.select("set_id", sig.alias("signature"))
