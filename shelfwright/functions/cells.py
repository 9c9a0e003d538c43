"""Validate spreadsheet cell text and parse it into typed values."""

from collections.abc import Callable
from dataclasses import dataclass

# Possessive quantifiers keep matching linear on cells of any length.
_SPACE = r"[ \t\n\r\f]*+"
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_INTEGER_PATTERN = rf"\A{_SPACE}[+-]?{_DIGITS}{_SPACE}\z"
_DECIMAL_PATTERN = rf"\A{_SPACE}[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?{_SPACE}\z"
_PLAIN_DECIMAL_PATTERN = r"\A[0-9]{1,18}+\.?+[0-9]{0,18}+\z"
_NON_CANONICAL_LOOKAHEAD = r"\A(?![1-9][0-9]*+\z)"
_ZERO_PADDING_PATTERN = r"\A(?:(-?)0*(?=[1-9])|-?0*(?=0))"


def canonical_text(cell: str) -> str:
    """Normalize integer strings of any length (' +007' becomes '7'), leaving other text unchanged.

    Spreadsheets often pad or reformat numeric codes, and codes for the same product must still match.
    """
    # Whitespace, signs and digits all sort before ':', so most text short-circuits on its first byte.
    needs_normalization = f"{cell} <> '' AND {cell} < ':' AND {cell} RLIKE r'{_NON_CANONICAL_LOOKAHEAD}{_INTEGER_PATTERN}'"
    normalized = f"regexp_replace(regexp_replace({cell}, '[^-0-9]', ''), r'{_ZERO_PADDING_PATTERN}', '$1')"
    return f"if({needs_normalization}, {normalized}, {cell})"


def to_decimal(cell: str) -> str:
    """Cast a valid cell to double. An empty cell becomes 0."""
    return f"if({cell} = '', 0D, try_cast(replace({cell}, '_') AS double))"


def is_decimal(cell: str) -> str:
    """True for a finite decimal number. A cast alone would also accept '2f', 'nan' and '1e999'."""
    is_finite = f"{cell} RLIKE r'{_DECIMAL_PATTERN}' AND abs({to_decimal(cell)}) < double('infinity')"
    # Fast path: nearly all prices are short, plain decimals that are known to be finite without parsing.
    return f"({cell} RLIKE r'{_PLAIN_DECIMAL_PATTERN}' OR ({is_finite}))"


def to_integer(cell: str) -> str:
    """Cast a valid cell to bigint. An empty cell becomes 0."""
    return f"if({cell} = '', 0L, try_cast(replace({cell}, '_') AS bigint))"


def is_integer(cell: str) -> str:
    """True for an integer within the bigint range."""
    return f"({cell} RLIKE r'{_INTEGER_PATTERN}' AND {to_integer(cell)} IS NOT NULL)"


@dataclass(frozen=True)
class CellType:
    """A SQL type, its conversion from cell text and an optional validator for non-blank cells."""

    sql_type: str
    clean: Callable[[str], str]
    is_valid: Callable[[str], str] | None = None


TEXT = CellType("string", canonical_text)
VERBATIM = CellType("string", lambda cell: cell)
DECIMAL = CellType("double", to_decimal, is_decimal)
INTEGER = CellType("bigint", to_integer, is_integer)
