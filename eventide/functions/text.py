"""Column functions for raw text: trimming, field validation and tokenizing.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a JVM ``String.trim`` removes at both ends.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))

# An integer field: optional sign and digits, padded by characters up to U+0020.
INTEGER_TEXT = r"\A[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*\z"

# A decimal number field: digits with an optional fraction, same padding.
DECIMAL_TEXT = r"\A[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[\x00-\x20]*\z"

# A date and time of day, to the second.
MOMENT_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Word tokens: runs of ASCII letters, digits and '_' (what a JVM ``\W+`` split keeps).
WORD = r"[a-zA-Z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Strip characters up to U+0020 (spaces, tabs, CR, LF, controls) at both ends."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def int32_field(c: Column | str) -> Column:
    """The field as ``int`` when it is a padded 32-bit integer, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), trim_control(c).try_cast("int"))


def int64_field(c: Column | str) -> Column:
    """The field as ``bigint`` when it is a padded 64-bit integer, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), trim_control(c).try_cast("bigint"))


def decimal_field(c: Column | str) -> Column:
    """The field as ``double`` when it is a padded decimal number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), trim_control(c).try_cast("double"))


def moment_field(c: Column | str) -> Column:
    """The field as the UTC instant of a padded ``yyyy-MM-dd HH:mm:ss``, else NULL, in any session time zone."""
    text = trim_control(c)
    return F.when(text.rlike(MOMENT_TEXT), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def day_field(c: Column | str) -> Column:
    """The date of a field that ``moment_field`` accepts, else NULL."""
    return F.when(moment_field(c).isNotNull(), F.substring(trim_control(c), 1, 10).try_cast("date"))


def split_fields(c: Column | str, sep: str = ",") -> Column:
    """Split on a literal separator, keeping every empty field (trailing ones too)."""
    return F.split(_col(c), _literal_pattern(sep), -1)


_REGEX_META = ".$|()[{^?*+\\"


def _literal_pattern(sep: str) -> str:
    """A regex matching ``sep`` literally.

    A single character is written bare (or with one backslash when it is a
    regex metacharacter): the JVM splits such a pattern without compiling a
    regex for every row.
    """
    if not sep:
        raise ValueError("separator must not be empty")
    if len(sep) == 1:
        return "\\" + sep if sep in _REGEX_META else sep
    return r"\Q" + sep.replace(r"\E", r"\E\\E\Q") + r"\E"


def split_tokens(c: Column | str, sep: str = ",") -> Column:
    """Split a line the way a JVM ``String.split`` does.

    Trailing empty tokens are dropped; an empty line gives one empty token and
    a non-empty line made only of separators gives none.  ``'a,,b,,'`` gives
    ``[a, '', b]``; ``',a'`` gives ``['', a]``.
    """
    c = _col(c)
    pattern = _literal_pattern(sep)
    # The regex is quadratic in long runs of separators; one character needs none.
    stripped = F.rtrim(c, F.lit(sep)) if len(sep) == 1 else F.regexp_replace(c, f"(?:{pattern})+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def ascii_words(c: Column | str, pattern: str = WORD) -> Column:
    """Lower-case (Unicode), then the runs of word characters, in order.

    Equal to splitting on runs of non-word characters and dropping empty
    pieces; extracting the runs uses one compiled pattern for all rows.
    """
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(pattern), 0)
