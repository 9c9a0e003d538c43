"""Detect feed vendors and products that likely duplicate catalog records under a different name or code."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, lower, nullif, regexp_replace

from shelfwright.functions.basics import flag
from shelfwright.toolkit.relational import aggregate, join_lookup


def find_vendor_name_variants(entries: DataFrame, partners: DataFrame) -> DataFrame:
    """Match vendor names in ``entries`` to partners whose names differ only in case, whitespace or accents."""
    vendors = aggregate(
        entries.filter("vendor_name <> ''"), ["vendor_name"], n_entries="count(*)"
    )
    existing_names = partners.selectExpr(
        "name AS vendor_name", "false AS is_new"
    ).distinct()
    vendor_names = vendors.join(existing_names, "vendor_name", "left").withColumn(
        "folded", _normalize_name("vendor_name")
    )
    partner_names = partners.selectExpr(
        "partner_id", "name AS partner_name"
    ).withColumn("folded", _normalize_name("partner_name"))
    pairs = join_lookup(partner_names, vendor_names, "folded", "inner").filter(
        "vendor_name <> partner_name"
    )
    return pairs.selectExpr(
        "vendor_name",
        "partner_id",
        "partner_name",
        "n_entries",
        "is_new IS NULL AS is_new",
    )


def find_renumbering_candidates(
    retiring_products: DataFrame, new_entries: DataFrame
) -> DataFrame:
    """Match products to new entries by barcode, or by part number if the manufacturers are equal or either is blank.

    Each side is exploded into its join keys. Different manufacturers that use the same part number share no key.
    """
    old_keys = _explode_match_keys(
        retiring_products,
        "old",
        "product_id",
        makers="maker, if(maker = '', NULL, 'any')",
    )
    new_keys = _explode_match_keys(
        new_entries, "new", makers="'', if(maker = '', 'any', maker)"
    )
    same_barcode = flag("old.barcode = new.barcode")
    same_manufacturer = "(old.maker = new.maker OR '' IN (old.maker, new.maker))"
    return (
        join_lookup(old_keys, new_keys, "meeting", "inner")
        .filter(f"meeting.maker = 'barcode' OR NOT {same_barcode}")
        .selectExpr(
            "product_id",
            "new.product_code AS new_code",
            "old.product_code AS old_code",
            f"{same_barcode} AS same_barcode",
            f"{flag(f'old.number = new.number AND {same_manufacturer}')} AS same_maker_number",
            f"{flag('old.vendor = new.vendor')} AS same_vendor",
        )
    )


def _explode_match_keys(
    records: DataFrame, alias: str, *keep: str, makers: str
) -> DataFrame:
    """Return one row per record and join key. Manufacturer names get an '=' prefix to avoid colliding with other keys."""
    normalized = records.selectExpr(
        *keep,
        "product_code",
        "nullif(nullif(upc_code, ''), '0') AS barcode",
        "nullif(nullif(mfr_num, ''), '0') AS number",
        "if(mfr_name <> '', concat('=', lower(mfr_name)), '') AS maker",
        "nullif(vendor_name, '') AS vendor",
    )
    join_keys = f"""transform(array('barcode', {makers}),
        name -> named_struct('maker', name, 'value', if(name = 'barcode', barcode, number)))"""
    non_null_keys = (
        f"filter({join_keys}, key -> key.maker IS NOT NULL AND key.value IS NOT NULL)"
    )
    return normalized.selectExpr(
        *keep, f"struct(*) AS {alias}", f"explode({non_null_keys}) AS meeting"
    )


def _normalize_name(column: str) -> Column:
    """Lowercase a name and strip accents and whitespace. Return null if the result is empty."""
    decomposed = arrow_udf(_normalize_nfd, "string").asNondeterministic()(lower(column))
    return nullif(regexp_replace(decomposed, r"[\p{Mn}\p{IsWhite_Space}]", ""), lit(""))


def _normalize_nfd(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and unicodedata.normalize("NFD", text) for text in texts.to_pylist()],
        pa.string(),
    )
