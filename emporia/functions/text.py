"""Text expressions: blanks, status normalisation, accent folding, city cleaning.

All of these are native Spark expressions (``translate``, ``regexp_replace``,
``lower``, ``trim``), so they run inside whole-stage code generation with no
Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accent map used to fold city names: each accented lower-case letter on the
# left becomes the plain letter on the right.  68 letters, grouped by base
# letter in the order a, c, e, i, o, u, y, d.  Letters outside the map (for
# example ü, ñ, ö) are deliberately kept as they are.
ACCENT_GROUPS: list[tuple[str, str]] = [
    ("áàảãạăắằẳẵặâấầẩẫậ", "a"),
    ("ç", "c"),
    ("éèẻẽẹêếềểễệ", "e"),
    ("íìỉĩị", "i"),
    ("óòỏõọôốồổỗộơớờởỡợ", "o"),
    ("úùủũụưứừửữự", "u"),
    ("ýỳỷỹỵ", "y"),
    ("đ", "d"),
]

ACCENTED = "".join(letters for letters, _ in ACCENT_GROUPS)
PLAIN = "".join(base * len(letters) for letters, base in ACCENT_GROUPS)

# Order statuses the marketplace defines.
ALLOWED_STATUSES: tuple[str, ...] = (
    "created", "approved", "shipped", "delivered",
    "canceled", "invoiced", "processing", "unavailable",
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """NULL, empty, or made only of whitespace (never NULL itself)."""
    c = col(c)
    return c.isNull() | (F.regexp_replace(c, r"\s", "") == F.lit(""))


def is_blank_spaces(c: str | Column) -> Column:
    """NULL, empty, or made only of space characters (never NULL itself)."""
    c = col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def only_digits(c: str | Column) -> Column:
    """Whether a text consists of digits; a line break at its end does not count as one."""
    return col(c).rlike(r"^[0-9]+\z")


def digits(c: str | Column) -> Column:
    """A text of digits between spaces as a whole number, NULL for any other text."""
    trimmed = F.trim(col(c))
    return F.when(only_digits(trimmed), trimmed.try_cast("bigint"))


def normalize_status(c: str | Column) -> Column:
    """Lower-case a status and drop trailing spaces: 'Delivered ' -> 'delivered'."""
    return F.lower(F.rtrim(col(c)))


def standardize_city(c: str | Column) -> Column:
    """Trim spaces and lower-case; accents, tabs and inner spaces stay."""
    return F.lower(F.trim(col(c)))


def fold_accents(c: str | Column, accented: str = ACCENTED, plain: str = PLAIN) -> Column:
    """Trim spaces, lower-case, then map accented letters to their base letter."""
    return F.translate(standardize_city(c), accented, plain)


def normalize_city(c: str | Column, accented: str = ACCENTED, plain: str = PLAIN) -> Column:
    """Fold accents; then, if anything but a letter remains, keep only a-z words.

    A value made only of letters (even unmapped ones such as 'birigüi') is
    kept as folded.  Otherwise every run of characters outside a-z becomes one
    space and the result is trimmed, so "olho d'água" gives 'olho d agua' and
    '4º centenário' gives 'centenario'.
    """
    folded = fold_accents(c, accented, plain)
    return (
        F.when(folded.rlike(r"\P{L}"), F.trim(F.regexp_replace(folded, "[^a-z]+", " ")))
        .otherwise(folded)
    )


def strip_special(c: str | Column) -> Column:
    """Delete every character other than ASCII letters, digits and spaces."""
    return F.regexp_replace(col(c), "[^A-Za-z0-9 ]", "")


def has_irregular(c: str | Column) -> Column:
    """True when the value holds anything but ASCII letters and spaces."""
    return col(c).rlike("[^A-Za-z ]")


def has_non_letter(c: str | Column) -> Column:
    """True when the value holds a character that is not a Unicode letter."""
    return col(c).rlike(r"\P{L}")


def length_ignoring_trailing_spaces(c: str | Column) -> Column:
    return F.length(F.rtrim(col(c)))
