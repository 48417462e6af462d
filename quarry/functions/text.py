"""Text expressions: lengths, keyword flags, tokens and spelling fingerprints."""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

# A token is a maximal run of ASCII letters, ASCII digits or code points from 128 up.
TOKEN_PATTERN = r"[A-Za-z0-9\x{80}-\x{10FFFF}]+"

# Characters dropped before fingerprinting: punctuation, separators and white space, control and format characters.
FINGERPRINT_DROP_PATTERN = r"[\p{P}\p{Z}\s\p{Cc}\p{Cf}]+"


def char_length(col: Column) -> Column:
    """Number of Unicode code points (NULL for NULL)."""
    return F.char_length(col)


def contains_any(col: Column, words: Sequence[str]) -> Column:
    """1 when ``col`` contains any of ``words`` as a case-sensitive substring, else 0 (NULL text gives 0)."""
    test = functools.reduce(lambda a, b: a | b, [F.coalesce(col.contains(w), F.lit(False)) for w in words])
    return F.when(test, 1).otherwise(0)


def threshold_flag(col: Column, limit: float) -> Column:
    """1 when strictly above ``limit``, else 0 (NULL gives 0)."""
    return F.when(col > limit, 1).otherwise(0)


def fold_ascii_case(col: Column) -> Column:
    """Lower-case ASCII letters only; every other character is left as it is."""
    return F.translate(col, ASCII_UPPER, ASCII_LOWER)


def tokens(col: Column) -> Column:
    """Array of tokens, ASCII case folded, in text order (empty for empty text, NULL for NULL)."""
    return F.regexp_extract_all(fold_ascii_case(col), F.lit(TOKEN_PATTERN), 0)


@functools.lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Pairs (accented letter, base letter) for every BMP letter whose compatibility decomposition is one
    base character followed only by combining marks, and after them the marks themselves without a counterpart."""
    src, dst, loose = [], [], []
    for cp in (*range(0xC0, 0xD800), *range(0xE000, 0x10000)):
        ch = chr(cp)
        if unicodedata.combining(ch):
            loose.append(ch)
            continue
        decomposed = unicodedata.normalize("NFKD", ch)
        if len(decomposed) < 2 or decomposed == ch:
            continue
        base, marks = decomposed[0], decomposed[1:]
        if all(unicodedata.combining(m) for m in marks) and not unicodedata.combining(base):
            src.append(ch)
            dst.append(base)
    return "".join(src + loose), "".join(dst)


def fold_accents(col: Column) -> Column:
    """Replace accented letters by their base letter (é -> e, Å -> A), also where the accent is a mark of its own."""
    src, dst = _accent_table()
    return F.translate(col, src, dst)


def fingerprint_clean(col: Column) -> Column:
    """Lower-case, fold accents, then drop punctuation, white space and control characters."""
    return F.regexp_replace(fold_accents(F.lower(col)), FINGERPRINT_DROP_PATTERN, "")


def ngram_fingerprint(col: Column, n: int = 2) -> Column:
    """Sorted distinct character ``n``-grams of the cleaned text, joined; shorter text is its own key."""
    clean = fingerprint_clean(col)
    grams = F.transform(F.sequence(F.lit(1), F.char_length(clean) - (n - 1)), lambda i: F.substring(clean, i, n))
    key = F.array_join(F.array_sort(F.array_distinct(grams)), "")
    return F.when(F.char_length(clean) < n, clean).otherwise(key)


def composite_key(cols: Sequence[Column], sep: str = "|") -> Column:
    """Join fields into one key text (NULL fields are skipped by ``concat_ws``)."""
    return F.concat_ws(sep, *cols)


def split_key(key: Column, sep: str = "|") -> Column:
    """The fields of a composite key as an array."""
    import re
    return F.split(key, re.escape(sep))


def format_fixed(x: Column, digits: int = 2) -> Column:
    """Fixed-point text rounded half up (``12.5`` -> ``'12.50'``), exact for decimals and integers."""
    return F.round(x.cast("decimal(38,18)"), digits).cast(f"decimal(38,{digits})").cast("string")


def fill_missing(col: Column, default) -> Column:
    """Replace NULL by a constant."""
    return F.coalesce(col, F.lit(default))
