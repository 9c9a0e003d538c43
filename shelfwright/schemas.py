"""Schema definitions for the catalog tables."""

from shelfwright.fields import FIELDS

OPTION_LINKS = "array<struct<attribute_name: string, value_name: string>>"

_RAW_FIELDS = ", ".join(f"{field.name} string" for field in FIELDS)
_TYPED_FIELDS = ", ".join(f"{field.name} {field.type.sql_type}" for field in FIELDS)

SCHEMAS = {
    "feed_files": """
        file_id bigint, file_name string, mimetype string, folder string, run_date date,
        uploaded_at timestamp, batches_done bigint, content binary,
        is_split boolean, piece_of bigint, piece_start bigint""",
    "feed_rows": f"file_id bigint, row_no bigint, {_RAW_FIELDS}",
    "products": f"""
        product_id bigint, {_TYPED_FIELDS}, default_code string, description_sale string, list_price double,
        uom string, active boolean, is_published boolean, sale_ok boolean, to_remove boolean,
        image_updated boolean, image_failed boolean, has_image boolean, routes array<string>,
        category_ids array<string>, file_id bigint""",
    "product_variants": f"""
        variant_id bigint, product_id bigint, default_code string, size string, unit string, unitqty string,
        base_list_price double, lst_price double, active boolean, to_remove boolean, file_id bigint,
        linked_options {OPTION_LINKS}""",
    "product_options": """
        option_id bigint, product_id bigint, attribute_name string, value_name string, price_extra double,
        active boolean, line_active boolean""",
    "sizes": "size string",
    "variant_costs": "cost_id bigint, variant_id bigint, company_id bigint, cost double",
    "partners": "partner_id bigint, name string, display_name string, partner_type string, active boolean",
    "supplier_prices": """
        price_id bigint, partner_id bigint, product_id bigint, variant_id bigint, company_id bigint,
        currency string, price double, min_qty double, delay bigint, sequence_no bigint,
        vendor_product_code string, mfr_name string, mfr_num string""",
    "product_images": """
        product_id bigint, image_url string, image_md5 string, n_bytes bigint, is_fallback boolean, error string""",
    "image_contents": "image_md5 string, content binary",
    "image_sources": "url string, http_status int, content_type string, content binary",
    "shop_requests": f"""
        request_id bigint, requested_at timestamp, kind string, visitor_id bigint, company_id bigint,
        user_groups array<string>, cart_quantity bigint, phrase string, in_description boolean,
        category_id string, facets {OPTION_LINKS}, product_id bigint, variant_id bigint, uom string,
        offer_price double""",
    "shop_categories": "category_id string, parent_id string, name string",
    "companies": """
        company_id bigint, name string, stale_policy string, hide_cart_public boolean, currency string,
        currency_rate double, logo binary""",
}

# Tables maintained by an import.
IMPORTED_TABLES = (
    "products",
    "product_variants",
    "product_options",
    "sizes",
    "variant_costs",
    "partners",
    "supplier_prices",
)

# Maps each id column to the tables that use it as a primary or foreign key.
ID_HOLDERS = {
    "file_id": ("feed_files", "feed_rows", "products", "product_variants"),
    "product_id": (
        "products",
        "product_variants",
        "product_options",
        "supplier_prices",
    ),
    "variant_id": ("product_variants", "variant_costs", "supplier_prices"),
    "option_id": ("product_options",),
    "cost_id": ("variant_costs",),
    "partner_id": ("partners", "supplier_prices"),
    "price_id": ("supplier_prices",),
}
