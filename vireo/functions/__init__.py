"""Column-expression helpers; everything here stays inside the JVM."""

from vireo.functions.hashing import (
    MERSENNE_31, affine_mod, lowest_set_bit, md5_prefix_hash, minhash_coefficients,
    trailing_zeros_62)
from vireo.functions.text import hashtag_tokens, parse_strict_long, strip_line, utf16_length

__all__ = [
    "MERSENNE_31", "affine_mod", "lowest_set_bit", "md5_prefix_hash", "minhash_coefficients",
    "trailing_zeros_62", "hashtag_tokens", "parse_strict_long", "strip_line", "utf16_length",
]
