"""Text cleaning: Unicode-aware trimming, case folding and display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad through
# hair space (U+2000-U+200A), line separator, paragraph separator, narrow no-break
# space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


# Letters that Unicode upper-cases to more than one character.
LONGER_IN_UPPER_CASE = "".join(chr(c) for c in range(0x80, 0x10000) if len(chr(c).upper()) > 1)


def trim_whitespace(col: Column) -> Column:
    """Strip Unicode white space at both ends (``F.trim`` strips spaces only)."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def blank_to_null(col: Column) -> Column:
    """NULL for NULL, empty or white-space-only text; otherwise the trimmed text."""
    trimmed = trim_whitespace(col)
    return F.when(trimmed == F.lit(""), F.lit(None)).otherwise(trimmed)


def lower_letters(col: Column) -> Column:
    """Lower-case each character by itself.

    Spark's ``lower`` looks at whole words: a capital sigma at a word's end becomes a final
    sigma, and a dotted capital I becomes two characters.
    """
    return F.lower(F.translate(col, "\u03a3\u0130", "\u03c3i"))


def upper_letters(col: Column) -> Column:
    """Upper-case each character by itself; those whose upper case is longer, like sharp s, stay."""
    kept = F.regexp_extract_all(col, F.lit(f"[{LONGER_IN_UPPER_CASE}]"), F.lit(0))
    between = F.transform(F.split(col, f"[{LONGER_IN_UPPER_CASE}]", -1), F.upper)
    whole = F.array_join(F.zip_with(between, F.array_append(kept, F.lit("")), lambda a, b: F.concat(a, b)), "")
    return F.when(F.rlike(col, F.lit(f"[{LONGER_IN_UPPER_CASE}]")), whole).otherwise(F.upper(col))


def normalize_lower(col: Column) -> Column:
    """Trimmed and lower-cased (per character), as keys are compared."""
    return lower_letters(trim_whitespace(col))


def normalize_upper(col: Column) -> Column:
    """Trimmed and upper-cased, as currency codes are stored."""
    return upper_letters(trim_whitespace(col))


# A word boundary: the position right after a character that is neither a letter nor
# a digit. Splitting there keeps every separator attached to the preceding piece.
_AFTER_SEPARATOR = r"(?<=[^\p{L}\p{N}])"


# Text whose only separators are plain spaces; Spark's own initcap handles it exactly.
_SPACE_SEPARATED = r"^[\p{L}\p{N} ]*$"


def initcap_words(col: Column) -> Column:
    """Upper-case the first character of every word and lower-case the rest.

    Words are separated by white space or by any character that is neither a letter
    nor a digit, so ``'o-neil.re'`` becomes ``'O-Neil.Re'`` (Spark's ``initcap``
    only starts words after a space). Text separated by spaces alone takes Spark's
    code-generated ``initcap``; only other text goes through the split-and-join path,
    whose lambda is evaluated outside code generation.
    """
    pieces = F.split(lower_letters(col), _AFTER_SEPARATOR, -1)
    capped = F.transform(
        pieces, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30))
    )
    return (
        F.when(col.isNull(), F.lit(None))
        .when(col.rlike(_SPACE_SEPARATED), F.initcap(col))
        .otherwise(F.array_join(capped, ""))
    )


def display_name(col: Column, underscores_to_spaces: bool = False) -> Column:
    """Title-cased display name of a key; parties also turn underscores into spaces."""
    base = F.replace(col, F.lit("_"), F.lit(" ")) if underscores_to_spaces else col
    return initcap_words(base)
