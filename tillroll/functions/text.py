"""Column expressions over OCR segment texts.

All patterns are ASCII: Java's ``[0-9]`` never matches full-width or
Arabic-Indic digits, so such digits are dropped rather than compared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A price-like token: an ASCII digit followed by digits, dots and commas only.
PRICE_PATTERN = r"^[0-9][0-9.,]*\z"
LOW_CONFIDENCE = 0.5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(text: Column | str) -> Column:
    """Remove U+0020 spaces at both ends; tabs and other blanks stay."""
    return F.btrim(_col(text), F.lit(" "))


def is_clean(text: Column | str) -> Column:
    """True when the text is non-NULL and non-empty after trimming spaces.

    NULL text gives NULL, which filters treat as false.
    """
    return F.length(trim_spaces(text)) > 0


def ascii_digits(text: Column | str) -> Column:
    """The text with every character other than ASCII 0-9 removed."""
    return F.regexp_replace(_col(text), r"[^0-9]", "")


def is_price_like(text: Column | str) -> Column:
    """Whole text is an ASCII digit followed by digits, '.' and ','."""
    return _col(text).rlike(PRICE_PATTERN)


def price_number(text: Column | str) -> Column:
    """Separators removed for price-like text, else NULL."""
    return F.when(is_price_like(text), F.translate(_col(text), ".,", ""))


def token_shape(text: Column | str) -> Column:
    """ASCII digits become '9' and ASCII letters 'a'; other characters stay."""
    return F.regexp_replace(F.regexp_replace(_col(text), r"[0-9]", "9"), r"[A-Za-z]", "a")


def digit_count(text: Column | str) -> Column:
    """Number of ASCII digits in the text."""
    return F.length(ascii_digits(text))


# ---- the same rules applied inside one OCR record's segment array -------------------
# These let per-receipt figures be computed where the record is read, without
# exploding segments or shuffling them.


def clean_segments(ocr: Column | str) -> Column:
    """The record's clean segments in reading order (text not yet trimmed)."""
    return F.filter(_col(ocr), lambda s: is_clean(s["text"]))


def segment_numbers(ocr: Column | str) -> Column:
    """Non-empty ASCII-digit strings of the clean segments, in reading order."""
    digits = F.transform(clean_segments(ocr), lambda s: ascii_digits(s["text"]))
    return F.filter(digits, lambda d: d != "")


# Letters OCR commonly reads in place of digits, and the digit each stands for.
MISREAD_LETTERS = "OQDILZSGB"
MISREAD_DIGITS = "000112568"


def repair_misreads(text: Column | str) -> Column:
    """Upper-case the text and replace letters commonly misread for digits."""
    return F.translate(F.upper(_col(text)), MISREAD_LETTERS, MISREAD_DIGITS)


def misread_digits(text: Column | str) -> Column:
    """ASCII digits of the text after reading O and o as 0, I and l as 1, S as 5 and B as 8.

    Letters are read so only within a run of digits, dots, commas and such
    letters that holds a digit: 'Rp75,OO0' gives '75000', and 'TOTAL' nothing.
    """
    runs = F.filter(F.regexp_extract_all(_col(text), F.lit(r"[0-9.,OoIlSB]+"), F.lit(0)), lambda run: run.rlike("[0-9]"))
    return ascii_digits(F.translate(F.array_join(runs, ""), "OoIlSB", "001158"))
