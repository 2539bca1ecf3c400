"""Portable hash expressions.

All hashes are plain SQL expressions so that they run inside whole-stage
codegen and can be restated in any SQL engine for testing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Mersenne prime 2^31 - 1, modulus of the min-hash family.
MERSENNE_31 = 2147483647


def md5_prefix_hash(col: Column) -> Column:
    """First 15 hex digits of the MD5 of the value's text, as a non-negative BIGINT."""
    return F.conv(F.substring(F.md5(col.cast("string")), 1, 15), 16, 10).cast("bigint")


def affine_mod(x: Column, a: int, b: int, p: int) -> Column:
    """(a * x + b) mod p as a non-negative residue; x must already lie in [0, p)."""
    return F.pmod(F.lit(a) * x + F.lit(b), F.lit(p))


def minhash_coefficients(n: int, p: int = MERSENNE_31) -> list[tuple[int, int]]:
    """The fixed min-hash family: a_i = 48271 (i+1) mod p, b_i = 16807 (i+1) mod p."""
    return [((48271 * (i + 1)) % p, (16807 * (i + 1)) % p) for i in range(n)]


def digest_coefficients(n: int, p: int = MERSENNE_31) -> list[tuple[int, int]]:
    """A fixed affine family with unrelated rows: a_i and b_i come from the MD5 of the texts 'a0', 'b0', 'a1' and so on."""
    prefix = lambda text: int(hashlib.md5(text.encode()).hexdigest()[:15], 16)
    return [(1 + prefix(f"a{i}") % (p - 1), prefix(f"b{i}") % p) for i in range(n)]


def lowest_set_bit(h: Column) -> Column:
    """2^(trailing zeros of h) for h > 0, and 1 for h = 0 (h must be non-negative)."""
    return F.when(h == 0, F.lit(1).cast("bigint")).otherwise(h.bitwiseAND(-h))


def trailing_zeros_62(h: Column) -> Column:
    """Trailing zero bits of the low 62 bits of a 64-bit hash (62 when they are all zero)."""
    low = h.bitwiseAND(F.lit((1 << 62) - 1))
    return F.when(low == 0, F.lit(62)).otherwise(
        F.bit_count(low.bitwiseAND(-low) - F.lit(1)))
