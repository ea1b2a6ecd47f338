"""Text matching and decoding as built-in column expressions.

Comparisons of actions, editors and forms ignore case, accents and trailing
spaces through Spark's ICU collations. Substring searches keep ``%`` and
``_`` as wildcards, so they fold both sides to lower case without accents and
use ``LIKE``; the fold removes combining marks and then translates letters whose
canonical decomposition is a plain letter plus such marks.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

EQUALITY_COLLATION = "UNICODE_CI_AI_RTRIM"


def _accent_fold_table(first: int = 0x00C0, last: int = 0x1FFF) -> tuple[str, str]:
    """Accented Latin and Greek letters and their lower-case base letters, by Unicode decomposition."""
    accented, plain = [], []
    for code in range(first, last + 1):
        letter = chr(code)
        parts = unicodedata.normalize("NFD", letter)
        if len(parts) > 1 and unicodedata.name(parts[0], "").startswith(("LATIN", "GREEK")):
            if all(unicodedata.combining(mark) for mark in parts[1:]):
                accented.append(letter)
                plain.append(parts[0].lower())
    return "".join(accented), "".join(plain)


ACCENTED, UNACCENTED = _accent_fold_table()
MARKS = r"\p{Mn}+"


def fold(text: Column) -> Column:
    """Lower case without accents, for matching that ignores both."""
    return F.translate(F.lower(F.regexp_replace(text, MARKS, "")), ACCENTED, UNACCENTED)


def fold_literal(text: str) -> str:
    """The same fold applied to a parameter on the driver."""
    table = str.maketrans(ACCENTED, UNACCENTED)
    return "".join(c for c in text if unicodedata.category(c) != "Mn").lower().translate(table)


def collated_equals(column: Column, text: str) -> Column:
    """Equality ignoring case, accents and trailing spaces (leading and inner spaces count)."""
    return F.collate(column, EQUALITY_COLLATION) == F.lit(text)


def contains_pattern(column: Column, text: str) -> Column:
    """``column LIKE '%text%'`` ignoring case and accents; ``%`` and ``_`` in text stay wildcards.

    A backslash in the text is an ordinary character, so it is escaped for
    LIKE. A null column never matches.
    """
    pattern = "%" + fold_literal(text).replace("\\", "\\\\") + "%"
    return fold(column).like(pattern)


# C-style backslash escapes, one token each: octal, hex, any escaped character,
# a lone final backslash, or a run of ordinary characters.
ESCAPE_TOKEN = r"(?s)\\[0-7]{1,3}|\\x[0-9A-Fa-f]{1,2}|\\.|\\|[^\\]++"

# The single-letter escapes and the control characters they stand for.
CONTROL_ESCAPES = {
    "\\n": "\n",
    "\\r": "\r",
    "\\t": "\t",
    "\\v": "\x0b",
    "\\f": "\x0c",
    "\\a": "\x07",
    "\\b": "\x08",
}


def _decode_token(token: Column) -> Column:
    """The UTF-8 bytes that a token stands for, in hexadecimal."""
    decoded = None
    for escape, char in CONTROL_ESCAPES.items():
        condition = token == F.lit(escape)
        decoded = F.when(condition, F.lit(char)) if decoded is None else decoded.when(condition, F.lit(char))
    text = decoded.when(token.startswith("\\") & (F.length(token) == 2), F.substring(token, 2, 1)).otherwise(token)
    return (
        F.when(token.rlike(r"^\\[0-7]"), F.right(F.concat(F.lit("0"), F.conv(F.substring(token, 2, 3), 8, 16)), F.lit(2)))
        .when(token.rlike(r"^\\x[0-9A-Fa-f]"), F.lpad(F.substring(token, 3, 2), 2, "0"))
        .otherwise(F.hex(text.cast("binary")))
    )


def decode_escapes(value: Column) -> Column:
    """Undo C-style backslash escapes left to right; ``''`` stays two quotes, null stays null.

    Octal and hex escapes give that byte, so several can spell one character in UTF-8;
    bytes that spell none become the replacement character. Values
    without a backslash are returned as they are; the others go through an
    interpreted ``transform``, so apply this to displayed rows, late in a plan.
    """
    tokens = F.regexp_extract_all(value, F.lit(ESCAPE_TOKEN), 0)
    decoded = F.make_valid_utf8(F.unhex(F.array_join(F.transform(tokens, _decode_token), "")).cast("string"))
    return F.when(value.contains("\\"), decoded).otherwise(value)


def escape_text(text: str) -> str:
    """The logged form of a value: backslash, quote and line breaks escaped with a backslash."""
    return (
        text.replace("\\", "\\\\")
        .replace("'", "\\'")
        .replace("\r", "\\r")
        .replace("\n", "\\n")
    )
