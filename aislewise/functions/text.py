"""Parsing of the unquoted, delimited lines in point-of-sale and catalog exports.

The functions take and return SQL expressions. A separator must be a punctuation character with no
special meaning in a regular expression.
"""

from __future__ import annotations

# Padding is the space and every control character below it. No-break spaces are part of a name.
PADDING = bytes(range(0x21))
PADDING_PATTERN = r"[\x00-\x20]*+"
_PADDING = f"string(x'{PADDING.hex()}')"


def trim_padding(text: str) -> str:
    """Remove leading and trailing padding from ``text``."""
    return f"btrim({text}, {_PADDING})"


def trim_column_if_padded(column: str) -> str:
    """Apply :func:`trim_padding` only if the first or last byte is padding.

    Avoids unnecessary trimming on columns that are rarely padded.
    """
    return f"if({column} >= '!' and substr(binary({column}), -1) > x'20', {column}, {trim_padding(column)})"


def split_trimmed(text: str, separator: str) -> str:
    """Trim and split ``text``, ignoring trailing separators. Individual fields are not trimmed."""
    return (
        f"split(trim(trailing '{separator}' from {trim_padding(text)}), '{separator}')"
    )


def split_fields(text: str, separator: str) -> str:
    """Split like :func:`split_trimmed`, but return an empty array for separator-only text.

    Blank text still yields one empty field.
    """
    separators_only_pattern = rf"\A{PADDING_PATTERN}{separator}++{PADDING_PATTERN}\z"
    return f"if({text} rlike r'{separators_only_pattern}', array(), {split_trimmed(text, separator)})"


def trim_elements(array_expr: str) -> str:
    """Trim padding from each element of a string array."""
    return f"transform({array_expr}, piece -> {trim_column_if_padded('piece')})"
