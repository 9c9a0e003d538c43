"""Product field definitions for vendor sheets. Extend ``FIELDS`` to import custom columns."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from shelfwright.functions.cells import DECIMAL, INTEGER, TEXT, VERBATIM, CellType

_TYPES = {"text": TEXT, "verbatim": VERBATIM, "decimal": DECIMAL, "integer": INTEGER}


@dataclass(frozen=True)
class Field:
    """A product column's name, vendor header label and cell type."""

    name: str
    label: str
    type: CellType = TEXT

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", self.name):
            raise ValueError(
                f"a field name must be a lower-case identifier, not {self.name!r}"
            )


Fields = Sequence[Field]

SLOT_NUMBERS = (1, 2, 3)

# Column names and header labels of the vendor sheet format.
PRODUCT_CODE_FIELD = Field("product_code", "CATNO")
SLOT_FIELDS = tuple(
    field
    for n in SLOT_NUMBERS
    for field in (
        Field(f"size_{n}", f"SIZE_{n}"),
        Field(f"unit_{n}", f"UNIT_{n}"),
        Field(f"unitqty_{n}", f"UNITQTY_{n}"),
        Field(f"cost_{n}", f"COST{n}", DECIMAL),
        Field(f"list_{n}", f"LIST{n}", DECIMAL),
    )
)
FIELDS = (
    PRODUCT_CODE_FIELD,
    Field("name", "SHORT DESCRIPTION"),
    Field("description", "LONG DESCRIPTION"),
    Field("categ_one", "CATEGORY1"),
    Field("categ_two", "CATEGORY2"),
    Field("unspsc", "UNSPSC"),
    Field("image_url", "IMAGE"),
    Field("product_url", "PRODUCT URL"),
    Field("weblink", "ADDITIONAL WEBLINK"),
    Field("weblink_title", "ADDITIONAL WEBLINK_TITLE"),
    Field("upc_code", "UPC"),
    Field("upn_code", "UPN"),
    Field("mfr_num", "MFRNO"),
    Field("mfr_name", "MFRNAME"),
    Field("vendor_name", "Vendor Name"),
    *SLOT_FIELDS,
)

# Commonly used optional fields.
SHIPPING_FIELDS = (
    Field("hazard_class", "HAZARD CLASS"),
    Field("weight", "WEIGHT", DECIMAL),
)


def parse_field(declaration: str) -> Field:
    """Parse a field from 'name:LABEL' or 'name:LABEL:type', where type is text, verbatim, decimal or integer."""
    name, label = declaration.split(":", 1)
    base_label, _, type_name = label.rpartition(":")
    return (
        Field(name, base_label, _TYPES[type_name])
        if base_label and type_name in _TYPES
        else Field(name, label)
    )


def select_fields_with_code(*names: str, slots: bool = False) -> Fields:
    """Return the product code, the named fields and optionally the slot fields, for jobs that need only a subset."""
    fields_by_name = {field.name: field for field in FIELDS}
    return (
        PRODUCT_CODE_FIELD,
        *(fields_by_name[name] for name in names),
        *(SLOT_FIELDS if slots else ()),
    )


def value_names(fields: Fields) -> list[str]:
    """Return the names of the non-key fields (all except the product code)."""
    return [field.name for field in fields if field.name != PRODUCT_CODE_FIELD.name]
