"""Row-by-row reference implementation of the import in plain Python, used to verify every table it writes.

New records get readable ids such as 'product P1'. ``normalize_tables`` maps Spark's output to the same ids.
"""

import copy
import math
import re
from collections import defaultdict

from shelfwright.fields import FIELDS, SLOT_NUMBERS
from tests.builders import arrow_schema, make_option_link, collect_rows

TABLES = (
    "products",
    "product_variants",
    "product_options",
    "variant_costs",
    "partners",
    "supplier_prices",
)
_SPACES = " \t\n\r\f"


def clean_text(cell: str | None) -> str | None:
    is_integer = cell is not None and re.fullmatch(
        r"[+-]?[0-9]+(_[0-9]+)*", cell.strip(_SPACES)
    )
    return str(int(cell)) if is_integer else cell


def clean_price(cell: str | None) -> float | None:
    """Parse a price cell, raising ValueError if it is invalid."""
    if not cell:
        return None if cell is None else 0.0
    if not re.fullmatch(r"[-+0-9_.eE]+", cell.strip(_SPACES)) or not math.isfinite(
        float(cell)
    ):
        raise ValueError(cell)
    return float(cell)


def parse_row(row: dict, fields=FIELDS) -> dict | None:
    """Return the row's cleaned fields, or None if the row is invalid."""
    try:
        cleaned = {
            f.name: (clean_price if f.type.is_valid else clean_text)(row.get(f.name))
            for f in fields
        }
    except ValueError:
        return None
    return cleaned if cleaned["product_code"] else None


def get_rows_before_failed_batch(
    rows: list[dict], batch_size: int = 1000
) -> list[dict]:
    """Return each file's rows up to, but excluding, its first batch that contains an invalid row."""
    first_failed_batch = defaultdict(lambda: math.inf)
    for row in rows:
        if parse_row(row) is None:
            first_failed_batch[row["file_id"]] = min(
                first_failed_batch[row["file_id"]], row["row_no"] // batch_size
            )
    return [
        row
        for row in rows
        if row["row_no"] // batch_size < first_failed_batch[row["file_id"]]
    ]


def build_entries(rows: list[dict], fields=FIELDS) -> dict[str, dict]:
    entries = {}
    for row in sorted(rows, key=lambda row: (row["file_id"], row["row_no"])):
        if cleaned := parse_row(row, fields):
            entry = entries.setdefault(cleaned["product_code"], cleaned)
            entry |= {
                name: value for name, value in cleaned.items() if value is not None
            }
            entry["file_id"] = row["file_id"]
    return entries


def get_unit_slots(product: dict) -> list[dict]:
    slots = [
        {
            field: product[f"{field}_{n}"]
            for field in ("size", "unit", "unitqty", "cost", "list")
        }
        for n in SLOT_NUMBERS
    ]
    code = product["product_code"] or ""
    return [
        slot | {"sku": code + (slot["unit"] or "") + slot["unitqty"]}
        for slot in slots
        if slot["unitqty"]
    ]


class CatalogModel:
    def __init__(self, tables: dict[str, list[dict]]):
        self.tables = {
            name: [
                _conform_to_schema(name, row)
                for row in copy.deepcopy(tables.get(name, []))
            ]
            for name in TABLES
        }
        self.company = min(
            tables["companies"], key=lambda company: company["company_id"]
        )
        self.outcomes = {}

    def find(self, table: str, **filters) -> list[dict]:
        return [row for row in self.tables[table] if filters.items() <= row.items()]

    def add(self, table: str, **values) -> dict:
        self.tables[table].append(_conform_to_schema(table, values))
        return self.tables[table][-1]

    def import_rows(self, rows: list[dict]) -> None:
        upserted_products = [
            product
            for _, entry in sorted(build_entries(rows).items())
            if (product := self._merge(entry))
        ]
        for product in upserted_products:
            self._add_options(product)
        seen_skus = set()
        for product in upserted_products:
            for slot in get_unit_slots(product):
                if slot["sku"] not in seen_skus:
                    seen_skus.add(slot["sku"])
                    self._upsert_variants(product, slot)
        for product in upserted_products:
            self._price(product)

    def sweep(self, file_ids: set[int], policy: str) -> None:
        for record in self.tables["products"] + self.tables["product_variants"]:
            if record["file_id"] in file_ids:
                record.update(active=True, to_remove=False)
            elif policy != "none":
                record.update(
                    active=policy == "flag" and record["active"], to_remove=True
                )

    def _merge(self, entry: dict) -> dict | None:
        """Upsert an entry's product and return it if it is new or changed, otherwise None."""
        code, values = entry["product_code"], {
            name: value for name, value in entry.items() if value is not None
        }
        values |= {"active": True, "is_published": True}
        matches = self.find("products", product_code=code)
        if not matches:
            self.outcomes[code] = "new" if "name" in values else "rejected"
            if "name" not in values:
                return None
            defaults = {
                "uom": "unit",
                "routes": ["dropship"],
                "sale_ok": True,
                "image_updated": True,
            }
            return self.add(
                "products", product_id=f"product {code}", **values, **defaults
            )
        product = min(matches, key=lambda match: match["product_id"])
        changed = any(
            product[name] != value
            for name, value in values.items()
            if name != "file_id"
        )
        self.outcomes[code] = "changed" if changed else "unchanged"
        if entry["image_url"] and entry["image_url"] != product["image_url"]:
            product.update(image_updated=True, image_failed=False)
        product.update(values)
        if changed:
            return product
        for slot in get_unit_slots(product):
            for variant in self.find(
                "product_variants",
                product_id=product["product_id"],
                default_code=slot["sku"],
                active=True,
            ):
                variant["file_id"] = product["file_id"]
        return None

    def _add_options(self, product: dict) -> None:
        sizes = {slot["size"] for slot in get_unit_slots(product)} - {None}
        line_key = {"product_id": product["product_id"], "attribute_name": "Size"}
        if any(sizes):
            for size in sizes - {
                option["value_name"]
                for option in self.find("product_options", **line_key)
            }:
                self.add(
                    "product_options",
                    **line_key,
                    value_name=size,
                    price_extra=0.0,
                    active=True,
                )
            for option in self.find("product_options", **line_key):
                option["line_active"] = True

    def _upsert_variants(self, product: dict, slot: dict) -> None:
        sku = slot["sku"]
        if not self.find("product_variants", default_code=sku):
            packaging = {"unit": slot["unit"], "unitqty": slot["unitqty"]}
            self.add(
                "product_variants",
                variant_id=f"variant {sku}",
                product_id=product["product_id"],
                default_code=sku,
                **packaging,
            )
        for variant in self.find("product_variants", default_code=sku):
            links = [
                link
                for link in variant["linked_options"] or []
                if not link or link["attribute_name"] != "Size"
            ]
            if self.find(
                "product_options",
                product_id=variant["product_id"],
                **make_option_link("Size", slot["size"]),
            ):
                links.append(make_option_link("Size", slot["size"]))
            variant.update(
                size=slot["size"],
                base_list_price=slot["list"],
                file_id=product["file_id"],
                active=True,
                linked_options=links,
            )
            cost_key = {
                "variant_id": variant["variant_id"],
                "company_id": self.company["company_id"],
            }
            for cost in self.find("variant_costs", **cost_key) or [
                self.add("variant_costs", **cost_key)
            ]:
                cost["cost"] = slot["cost"]

    def _price(self, product: dict) -> None:
        variants = self.find("product_variants", product_id=product["product_id"])
        for variant in variants:
            variant["lst_price"] = variant["base_list_price"]
        active_prices = [
            variant["lst_price"]
            for variant in variants
            if variant["active"] and variant["lst_price"] is not None
        ]
        product["list_price"] = min(active_prices, default=product["list_price"])

        variant_ids = [variant["variant_id"] for variant in variants]
        self.tables["supplier_prices"] = [
            price
            for price in self.tables["supplier_prices"]
            if price["product_id"] != product["product_id"]
            and price["variant_id"] not in variant_ids
        ]
        if product["vendor_name"]:
            self._add_supplier_prices(product, variant_ids)

    def _add_supplier_prices(self, product: dict, variant_ids: list) -> None:
        vendor_name = product["vendor_name"]
        company_id = self.company["company_id"]
        vendors = self.find("partners", name=vendor_name) or [
            self.add(
                "partners",
                partner_id=f"partner {vendor_name}",
                name=vendor_name,
                display_name=vendor_name,
                partner_type="contact",
                active=True,
            )
        ]
        if len(variant_ids) * len(vendors) == 1:
            offers = [(None, product["cost_1"])]
        else:
            costs = [
                cost
                for variant_id in variant_ids
                for cost in self.find(
                    "variant_costs", variant_id=variant_id, company_id=company_id
                )
            ]
            offers = [(cost["variant_id"], cost["cost"]) for cost in costs]
        for variant_id, price in offers:
            self.add(
                "supplier_prices",
                partner_id=max(vendor["partner_id"] for vendor in vendors),
                product_id=product["product_id"],
                variant_id=variant_id,
                company_id=company_id,
                currency=self.company["currency"],
                price=price,
                min_qty=0.0,
                delay=1,
                sequence_no=1,
                vendor_product_code=product["default_code"],
                mfr_name=product["mfr_name"],
                mfr_num=product["mfr_num"],
            )


def normalize_tables(
    catalog, original_tables: dict[str, list[dict]]
) -> dict[str, list[dict]]:
    """Collect a catalog's tables, assert that their ids are unique, and replace new ids with the model's ids."""
    tables = {
        name: [_conform_to_schema(name, row) for row in collect_rows(catalog[name])]
        for name in TABLES
    }
    natural_keys = {
        "products": "product_code",
        "product_variants": "default_code",
        "partners": "name",
    }
    for name, rows in tables.items():
        id_column = arrow_schema(name).names[0]
        assert len({row[id_column] for row in rows} - {None}) == len(
            rows
        ), f"ids of {name} are not unique"
        existing_ids = {row[id_column] for row in original_tables.get(name, [])}
        entity = id_column.removesuffix("_id")
        id_mapping = {
            row[id_column]: (
                f"{entity} {row[natural_keys[name]]}" if name in natural_keys else None
            )
            for row in rows
            if row[id_column] not in existing_ids
        }
        for row in (
            row
            for table_rows in tables.values()
            for row in table_rows
            if id_column in row
        ):
            row[id_column] = id_mapping.get(row[id_column], row[id_column])
    return tables


def _conform_to_schema(table: str, row: dict) -> dict:
    """Return the row with exactly the table's declared columns, defaulting unset booleans to False."""
    return {
        column.name: (
            bool(row.get(column.name))
            if column.type == "bool"
            else row.get(column.name)
        )
        for column in arrow_schema(table)
    }
