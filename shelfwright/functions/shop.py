"""Expressions for product visibility and purchase permissions in the shop."""

from shelfwright.functions.basics import flag

# The only attribute that imports maintain, as a SQL literal.
SIZE = "'Size'"

IS_SALEABLE = "active AND is_published AND sale_ok"
IS_SAVE_REQUEST = "kind IN ('wishlist', 'compare')"

_IS_SIGNED_IN = "arrays_overlap(user_groups, array('portal', 'internal', 'technical'))"

# Evaluated on a request joined to its company. Companies may hide the cart from anonymous visitors.
CAN_BUY = f"(NOT {flag('hide_cart_public')} OR {flag(_IS_SIGNED_IN)})"

# The distinct sizes linked to a variant.
LINKED_SIZES = f"""array_distinct(array_compact(transform(
    coalesce(linked_options, array()), link -> if(link.attribute_name = {SIZE}, link.value_name, NULL))))"""
