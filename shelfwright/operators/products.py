"""Match feed entries to products and upsert them into the product table."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from shelfwright.fields import PRODUCT_CODE_FIELD, FIELDS, Fields, value_names
from shelfwright.functions.basics import batch_number, flag, is_blank, literal
from shelfwright.toolkit.numbering import with_new_ids
from shelfwright.toolkit.relational import aggregate, assign, first_by, join_lookup

# SQL predicate for merged products whose variants, costs and prices must be recomputed.
IS_TOUCHED = "_outcome IN ('new', 'changed', 'deferred')"

DROPSHIP_ROUTE = "'dropship'"

# Default column values for newly imported products, as SQL expressions.
NEW_PRODUCT_DEFAULTS = {
    "internal_category": "'all'",
    "product_type": "'consu'",
    "tracking": "'none'",
    "uom": "'unit'",
    "purchase_uom": "'unit'",
    "sale_line_warn": "'no-message'",
    "purchase_line_warn": "'no-message'",
    "invoice_policy": "'order'",
    "purchase_method": "'receive'",
    "routes": f"array({DROPSHIP_ROUTE})",
    "active": "true",
    "is_published": "true",
    "sale_ok": "true",
    "purchase_ok": "true",
    "image_updated": "true",
}

_IMAGE_CHANGED = flag("entry.image_url <> '' AND NOT entry.image_url <=> image_url")
_UNMATCHED_OUTCOME = "if(entry.name IS NULL, 'rejected', 'new')"


@dataclass(frozen=True)
class ProductRules:
    """Import configuration: the feed fields to read and the additional column values to set.

    ``on_create`` and ``on_update`` map column names to SQL or ``Column`` expressions over the product's new
    values. They override feed values and defaults, and may add new columns to the product table.
    """

    fields: Fields = FIELDS
    invoice_policy: str | None = None
    purchase_method: str | None = None
    on_create: Mapping[str, str | Column] = field(default_factory=dict)
    on_update: Mapping[str, str | Column] = field(default_factory=dict)


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Return the product with the lowest id for each product code, including archived products."""
    return first_by(
        products.filter("product_code <> ''"), ["product_code"], "product_id"
    )


def get_canonical_product_ids(products: DataFrame) -> DataFrame:
    """Return the codes and ids of the products that ``deduplicate_products`` keeps."""
    return aggregate(
        products.filter("product_code <> ''"),
        ["product_code"],
        product_id="min(product_id)",
    )


def match_entries(
    entries: DataFrame, products: DataFrame, fields: Fields = FIELDS
) -> DataFrame:
    """Pack each entry into an ``entry`` struct and left join it to its product's current values."""
    existing_products = products.selectExpr(
        "product_id", "active", "is_published", *(f.name for f in fields)
    )
    return _pack_entry_struct(entries).join(
        deduplicate_products(existing_products), "product_code", "left"
    )


def classify_entries(
    entries: DataFrame, products: DataFrame, fields: Fields = FIELDS
) -> DataFrame:
    """Label each entry with its expected import outcome: 'new', 'rejected', 'changed' or 'unchanged'."""
    return match_entries(entries, products, fields).selectExpr(
        "product_code",
        "product_id",
        "entry.file_id",
        "entry.row_no",
        f"if(product_id IS NULL, {_UNMATCHED_OUTCOME}, {_matched_outcome_expr(fields)}) AS outcome",
        f"product_id IS NOT NULL AND {_IMAGE_CHANGED} AS image_changed",
    )


def compute_field_changes(
    entries: DataFrame, products: DataFrame, fields: Fields = FIELDS
) -> DataFrame:
    """Return one row per matched product and changed field, with the old and new values."""
    change_exprs = []
    for name, is_text in (
        (f.name, f.type.sql_type == "string")
        for f in fields
        if f.name != PRODUCT_CODE_FIELD.name
    ):
        values = (name, f"entry.{name}")
        nulls = ("NULL", "NULL")
        old_text, new_text, old_price, new_price = (
            values + nulls if is_text else nulls + values
        )
        change_struct = f"""struct(
            '{name}' AS field, string({old_text}) AS old_text, string({new_text}) AS new_text,
            double({old_price}) AS old_price, double({new_price}) AS new_price)"""
        change_exprs.append(f"if({_field_changed_expr(name)}, {change_struct}, NULL)")
    matched = match_entries(entries, products, fields).filter("product_id IS NOT NULL")
    return matched.selectExpr(
        "product_id", f"inline(array_compact(array({', '.join(change_exprs)})))"
    )


def count_outcomes_by_batch(
    batch_counts: DataFrame, classified: DataFrame, batch_size: int
) -> DataFrame:
    """Break down each batch's row count into invalid rows, rows superseded by a later row, and entry outcomes."""
    outcome_by_column = {
        "n_rejected": "rejected",
        "n_created": "new",
        "n_changed": "changed",
        "n_unchanged": "unchanged",
    }
    outcome_counts = aggregate(
        classified.selectExpr(
            "file_id", f"{batch_number('row_no', batch_size)} AS batch_no", "outcome"
        ),
        ["file_id", "batch_no"],
        n_entries="count(*)",
        **{
            name: f"count_if(outcome = '{outcome}')"
            for name, outcome in outcome_by_column.items()
        },
    )
    return batch_counts.join(
        outcome_counts, ["file_id", "batch_no"], "left"
    ).selectExpr(
        "file_id",
        "batch_no",
        "n_rows",
        "n_bad",
        "n_rows - n_bad - coalesce(n_entries, 0) AS n_superseded",
        *(f"coalesce({name}, 0) AS {name}" for name in outcome_by_column),
    )


def merge_products(
    products: DataFrame,
    entries: DataFrame,
    last_id: int,
    rules: ProductRules = ProductRules(),
) -> DataFrame:
    """Upsert entries into the product table.

    A matched product is updated with its entry's non-null fields and republished. A new image URL queues a
    download and clears any previous failure. An unmatched entry is inserted with the importer's defaults,
    or rejected if it has no name.

    ``_outcome`` is 'new', 'changed', 'unchanged' or 'unlisted' for products, and 'rejected' for rejected entries.
    ``_image_changed`` flags a new image URL.
    """
    # Resolve ids from the product codes alone, so the wide entry rows are computed and joined only once.
    existing_ids = get_canonical_product_ids(products)
    new_codes = entries.selectExpr("product_code").join(
        existing_ids, "product_code", "left_anti"
    )
    ids = existing_ids.unionByName(
        with_new_ids(new_codes, "product_id", ["product_code"], last_id)
    )
    merged = _apply_entries(
        products, _pack_entry_struct(entries).join(ids, "product_code"), "full", rules
    )
    overrides = {
        "invoice_policy": rules.invoice_policy,
        "purchase_method": rules.purchase_method,
    }
    defaults = NEW_PRODUCT_DEFAULTS | {
        name: literal(value) for name, value in overrides.items() if value
    }
    return _assign_where(
        _assign_where(merged, "_outcome = 'new'", defaults),
        "_outcome = 'new'",
        rules.on_create,
    )


def merge_products_small_batch(
    products: DataFrame,
    entries: DataFrame,
    last_id: int,
    rules: ProductRules = ProductRules(),
) -> DataFrame:
    """Like ``merge_products``, but avoid shuffling unmatched products when ``entries`` is small."""
    codes = entries.selectExpr("product_code")
    matched, unmatched = (
        join_lookup(products, codes, "product_code", how)
        for how in ("left_semi", "left_anti")
    )
    merged = merge_products(matched, entries, last_id, rules)
    return merged.unionByName(
        update_products(unmatched, entries.limit(0), rules), allowMissingColumns=True
    )


def defer_derivation(merged: DataFrame) -> DataFrame:
    """Flag new and changed products so that a later import derives their variants and prices."""
    already_deferred = (
        flag("awaits_variants") if "awaits_variants" in merged.columns else "false"
    )
    return assign(merged, awaits_variants=f"{IS_TOUCHED} OR {already_deferred}")


def resume_derivation(merged: DataFrame) -> DataFrame:
    """Clear ``awaits_variants`` on flagged products in the feed, relabeling the unchanged ones as 'deferred'."""
    if "awaits_variants" not in merged.columns:
        return merged
    return assign(
        merged,
        _outcome="if(awaits_variants AND _outcome = 'unchanged', 'deferred', _outcome)",
        awaits_variants=flag("awaits_variants AND _outcome = 'unlisted'"),
    )


def update_products(
    products: DataFrame, entries: DataFrame, rules: ProductRules = ProductRules()
) -> DataFrame:
    """Like ``merge_products``, but ignore unmatched entries."""
    return _apply_entries(
        products,
        _pack_entry_struct(entries).join(
            get_canonical_product_ids(products), "product_code"
        ),
        "left",
        rules,
    )


def build_new_products(
    products: DataFrame,
    entries: DataFrame,
    last_id: int,
    rules: ProductRules = ProductRules(),
) -> DataFrame:
    """Return only the rows that ``merge_products`` would add."""
    unmatched = entries.join(
        get_canonical_product_ids(products), "product_code", "left_anti"
    )
    return merge_products(products.limit(0), unmatched, last_id, rules)


def split_rejected(
    merged: DataFrame, fields: Fields = FIELDS
) -> tuple[DataFrame, DataFrame]:
    """Split a merge result into products and rejected entries."""
    rejected = merged.filter("_outcome = 'rejected'").selectExpr(
        *(f.name for f in fields), "file_id"
    )
    return merged.filter("_outcome <> 'rejected'"), rejected


def enable_dropshipping(products: DataFrame) -> DataFrame:
    """Add the drop-ship route to products, keeping their other routes."""
    return assign(
        products,
        routes=f"array_union(coalesce(routes, array()), array({DROPSHIP_ROUTE}))",
    )


def with_matched_id(products: DataFrame) -> DataFrame:
    """Add ``matched_id``, the canonical product id for each row's product code, or null if the code is blank."""
    canonical_ids = get_canonical_product_ids(products).withColumnRenamed(
        "product_id", "matched_id"
    )
    return join_lookup(products, canonical_ids, "product_code")


def set_aside_products(products: DataFrame) -> DataFrame:
    """Return the products that no feed can match, with the reason: a missing or duplicate product code."""
    unmatchable = with_matched_id(products).filter("NOT matched_id <=> product_id")
    return unmatchable.selectExpr(
        "*", f"if({is_blank('product_code')}, 'no_code', 'shadowed') AS reason"
    )


def _pack_entry_struct(entries: DataFrame) -> DataFrame:
    return entries.selectExpr("product_code", "struct(*) AS entry")


def _apply_entries(
    products: DataFrame, entries_with_ids: DataFrame, how: str, rules: ProductRules
) -> DataFrame:
    """Join products to entries on ``product_id`` and overwrite product fields with non-null entry values."""
    missing_columns = {
        f.name: f"CAST(NULL AS {f.type.sql_type})"
        for f in rules.fields
        if f.name not in products.columns
    }
    joined = assign(products, **missing_columns).join(
        entries_with_ids.drop("product_code"), "product_id", how
    )
    is_listed = "entry.product_code IS NOT NULL"
    image_changed = f"(product_code IS NOT NULL AND {_IMAGE_CHANGED})"
    updated = assign(
        joined,
        **{
            name: f"coalesce(entry.{name}, {name})"
            for name in ["file_id", *(f.name for f in rules.fields)]
        },
        active=f"{is_listed} OR {flag('active')}",
        is_published=f"{is_listed} OR {flag('is_published')}",
        image_updated=f"{image_changed} OR {flag('image_updated')}",
        image_failed=f"NOT {image_changed} AND {flag('image_failed')}",
        has_image=flag("has_image"),
        to_remove=flag("to_remove"),
        _outcome=f"""CASE WHEN NOT {is_listed} THEN 'unlisted'
                          WHEN product_code IS NULL THEN {_UNMATCHED_OUTCOME}
                          ELSE {_matched_outcome_expr(rules.fields)} END""",
        _image_changed=image_changed,
    )
    return _assign_where(
        updated.drop("entry"), "_outcome IN ('changed', 'unchanged')", rules.on_update
    )


def _field_changed_expr(name: str) -> str:
    return f"(entry.{name} IS NOT NULL AND NOT entry.{name} <=> {name})"


def _matched_outcome_expr(fields: Fields) -> str:
    """Build the SQL for a matched product's outcome. Reactivating or republishing also counts as a change."""
    any_field_changed = " OR ".join(
        _field_changed_expr(name) for name in value_names(fields)
    )
    return f"if(NOT {flag('active AND is_published')} OR {any_field_changed}, 'changed', 'unchanged')"


def _assign_where(
    df: DataFrame, condition: str, values: Mapping[str, str | Column]
) -> DataFrame:
    """Set columns on rows that match ``condition``. New columns are null on all other rows."""
    column_exprs = {}
    for name, value in values.items():
        old_value = name if name in df.columns else "NULL"
        if isinstance(value, str):
            column_exprs[name] = f"if({condition}, {value}, {old_value})"
        else:
            column_exprs[name] = when(expr(condition), value).otherwise(expr(old_value))
    return assign(df, **column_exprs)
