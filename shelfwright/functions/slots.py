"""Expressions for slots: up to three purchase options per product, each with size, unit, quantity, cost and list price."""

from collections.abc import Callable

from shelfwright.fields import SLOT_NUMBERS

_SLOT_PARTS = ("size", "unit", "unitqty", "cost", "list")


def slot_exists(n: int) -> str:
    """True if slot ``n`` is populated, meaning it has a non-empty quantity."""
    return f"coalesce(unitqty_{n} <> '', false)"


def sku(n: int) -> str:
    """Concatenate product code, unit and quantity. There is no separator, so different slots can share a SKU."""
    return f"concat_ws('', product_code, unit_{n}, unitqty_{n})"


def map_slots(value_fn: Callable[[int], str]) -> str:
    """Build an array of ``value_fn(n)`` for each populated slot, dropping nulls."""
    values = ", ".join(
        f"if({slot_exists(n)}, {value_fn(n)}, NULL)" for n in SLOT_NUMBERS
    )
    return f"array_compact(array({values}))"


def any_slot(condition: Callable[[int], str] = lambda n: "true") -> str:
    """True if any populated slot satisfies ``condition(n)``."""
    return (
        "("
        + " OR ".join(f"({slot_exists(n)} AND {condition(n)})" for n in SLOT_NUMBERS)
        + ")"
    )


def differs_from_earlier_slots(n: int) -> str:
    """True unless slot ``n`` duplicates a lower-numbered slot in all five values."""
    duplicate_conditions = [
        " AND ".join(f"{part}_{n} <=> {part}_{m}" for part in _SLOT_PARTS)
        for m in range(1, n)
    ]
    return f"NOT ({' OR '.join(duplicate_conditions) or 'false'})"


def is_quote(n: int) -> str:
    """True if slot ``n`` has a positive list price and no lower-numbered populated slot has one for the same SKU."""
    earlier_quote_conditions = [
        f"{slot_exists(m)} AND list_{m} > 0 AND {sku(m)} = {sku(n)}"
        for m in range(1, n)
    ]
    return f"list_{n} > 0 AND NOT coalesce({' OR '.join(earlier_quote_conditions) or 'false'}, false)"


SLOT_SKUS = map_slots(sku)
SLOT_SIZES = f"array_distinct({map_slots('size_{}'.format)})"
