"""Text expressions: Unicode white space, word tokens, vowels, initials."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: ASCII controls \t \n \v \f \r,
# the separators \x1c-\x1f, space, NEL, no-break space, ogham space mark,
# en quad to hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.  Written so that Java
# regexes (Spark) and RE2 (DuckDB) read it the same way.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters as a plain string, for character-set trimming.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A word: a maximal run of Unicode letters, Unicode numbers (digits, '²',
# '½', Roman numerals) and '_'.  Combining marks and everything else separate.
WORD_PATTERN = r"[\p{L}\p{N}_]+"

# Vowels counted in titles: plain and acute-accented, after lower-casing.
COUNTED_VOWELS = "aeiouáéíóú"

# Vowels that make a word "vowel-initial": unaccented only.
INITIAL_VOWELS = ("a", "e", "i", "o", "u")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space at both ends, like Python's ``str.strip()``.

    Spark's one-argument ``trim`` only removes spaces; ``btrim`` with the
    whole white-space set trims tabs and no-break spaces too, without a regex.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or only white space (null stays null)."""
    return strip_ws(c) == F.lit("")


def words(c: Column | str) -> Column:
    """Array of the lower-cased words of a text, in order.

    ``lower`` applies full Unicode case mapping, final sigma included, and the
    word class is Unicode-aware, so accented spellings stay distinct words.
    """
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_PATTERN), 0)


def vowel_count(c: Column | str) -> Column:
    """Number of counted vowels (``COUNTED_VOWELS``) in the lower-cased text."""
    return F.regexp_count(F.lower(_col(c)), F.lit(f"[{COUNTED_VOWELS}]"))


def first_char(c: Column | str) -> Column:
    """First character (code point) of the text; '' for '' and null for null."""
    return F.substring(_col(c), 1, 1)


def starts_with_vowel(c: Column | str) -> Column:
    """True when the lower-cased first character is an unaccented vowel.

    Null and empty words give False, so the complement keeps them.
    """
    return F.coalesce(F.lower(first_char(c)).isin(*INITIAL_VOWELS), F.lit(False))


def split_items(c: Column | str, sep: str = ",") -> Column:
    """Split at every separator, keeping empty and trailing items."""
    return F.split(_col(c), F.lit(sep), -1)


def field(c: Column | str, sep: str, n: int) -> Column:
    """The n-th (1-based) field of a separated text; '' when it has fewer fields.

    A literal (non-regex) split that only scans the line.
    """
    return F.split_part(_col(c), F.lit(sep), F.lit(n))


def field_count(c: Column | str, sep: str) -> Column:
    """Number of fields, ``sep`` occurrences plus one (non-overlapping, left to right)."""
    x = _col(c)
    removed = F.length(x) - F.length(F.replace(x, F.lit(sep), F.lit("")))
    return (removed / len(sep)).cast("int") + 1
