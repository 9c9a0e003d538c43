"""SQL expression helpers shared by all tables."""


def literal(text: str | None) -> str:
    """Format a Python string as an escaped SQL string literal."""
    if text is None:
        return "CAST(NULL AS string)"
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def bigint(number: int | None) -> str:
    """Format a Python integer as a SQL bigint literal."""
    return "CAST(NULL AS bigint)" if number is None else f"{number:d}L"


def flag(value: str) -> str:
    """Coalesce a nullable boolean to false."""
    return f"coalesce({value}, false)"


def null_safe_flags(*columns: str) -> list[str]:
    """Return select expressions that replace null with false in the given boolean columns."""
    return [f"{flag(column)} AS {column}" for column in columns]


def is_blank(text: str) -> str:
    """True for null or an empty string. Whitespace does not count as blank."""
    return f"(coalesce({text}, '') = '')"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing ASCII whitespace."""
    return rf"btrim({text}, ' \t\n\r\u000C')"


def batch_number(position: str, batch_size: int) -> str:
    """Return the zero-based index of the fixed-size batch containing ``position``."""
    if batch_size < 1:
        raise ValueError(f"a batch needs at least one row, not {batch_size}")
    return f"(({position} - pmod({position}, {batch_size})) DIV {batch_size})"
