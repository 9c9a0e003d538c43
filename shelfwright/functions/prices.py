"""Expressions for selling prices and unit conversion."""

# Maps each unit of sale to its measure and conversion factor.
UNITS = {"unit": ("count", 1), "dozen": ("count", 12), "kg": ("weight", 1)}


def has_own_price(base_price: str = "base_list_price") -> str:
    """True if the variant's base price is set. Null and 0 count as unset."""
    return f"coalesce({base_price} <> 0, false)"


def effective_price(
    base_price: str = "base_list_price", product_price: str = "list_price"
) -> str:
    """Return the variant's price, falling back to the product price if unset."""
    return f"if({has_own_price(base_price)}, {base_price}, {product_price})"


def convert_unit_price(price: str, from_unit: str, to_unit: str) -> str:
    """Convert a price between two known units of the same measure; otherwise return it unchanged."""
    entries = ", ".join(
        f"'{name}', named_struct('measure', '{measure}', 'size', {factor}D)"
        for name, (measure, factor) in UNITS.items()
    )
    source, target = (
        f"try_element_at(map({entries}), {unit})" for unit in (from_unit, to_unit)
    )
    return f"if({source}.measure = {target}.measure, {price} * {target}.size / {source}.size, {price})"
