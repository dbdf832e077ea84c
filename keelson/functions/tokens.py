"""Whitespace tokens as a plain ``str.split()`` would cut them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: ASCII whitespace, the file/group/record/unit
# separators U+001C..U+001F, and the Unicode white-space characters
# U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    r"\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
TOKEN_PATTERN = f"[^{WHITESPACE_CLASS}]+"


def tokens(text: str | Column) -> Column:
    """Array of maximal non-whitespace runs; case and punctuation are kept."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)


def reducer_bucket(word: str | Column) -> Column:
    """Bucket of a word by its lower-cased first character: <= 'i' -> 0, <= 'r' -> 1, else 2."""
    c = F.col(word) if isinstance(word, str) else word
    first = F.lower(F.substring(c, 1, 1))
    return F.when(first <= F.lit("i"), 0).when(first <= F.lit("r"), 1).otherwise(2).cast("int")
