"""Retire stale products and variants that no longer appear in vendor feeds."""

from pyspark.sql import DataFrame

from shelfwright.functions.basics import flag, null_safe_flags
from shelfwright.operators.products import get_canonical_product_ids
from shelfwright.operators.variants import count_variants
from shelfwright.toolkit.relational import aggregate, assign, join_lookup

# Maps each policy to the SQL expressions for a stale record's (active, to_remove) flags.
STALE_POLICIES = {
    "archive": ("false", "true"),
    "flag": (flag("active"), "true"),
    "none": (flag("active"), flag("to_remove")),
}


def validate_stale_policy(policy: str) -> None:
    """Raise ``ValueError`` if ``policy`` is not a known stale policy."""
    if policy not in STALE_POLICIES:
        raise ValueError(
            f"unknown stale policy {policy!r}; choose from {', '.join(STALE_POLICIES)}"
        )


def apply_stale_policy(
    records: DataFrame, current_files: DataFrame, policy: str
) -> DataFrame:
    """Reactivate the products or variants last seen in ``current_files`` and apply ``policy`` to the rest."""
    validate_stale_policy(policy)
    return assign(
        _with_stale_flag(records, current_files), **_policy_flag_exprs(policy)
    ).selectExpr(*records.columns)


def compare_policies(
    records: DataFrame, current_files: DataFrame, keep: list[str]
) -> DataFrame:
    """Return one row per record and stale policy, with the resulting flags and the ``keep`` columns."""
    policy_structs = ", ".join(
        "struct('{policy}' AS policy, {active} AS active, {to_remove} AS to_remove)".format(
            policy=policy, **_policy_flag_exprs(policy)
        )
        for policy in STALE_POLICIES
    )
    outcomes = _with_stale_flag(records, current_files).selectExpr(
        *keep, "stale", f"inline(array({policy_structs}))"
    )
    return outcomes.selectExpr("policy", *keep, "stale", "active", "to_remove")


def with_retirement_flag(
    products: DataFrame, entries: DataFrame, files: DataFrame
) -> DataFrame:
    """Return active products, with ``retires`` marking those that importing ``entries`` from ``files`` would retire."""
    matched = get_canonical_product_ids(products).join(
        entries, "product_code", "left_semi"
    )
    listed = matched.selectExpr("product_id", "true AS listed")
    joined = _with_stale_flag(products.filter("active"), files).join(
        listed, "product_id", "left"
    )
    return assign(joined, retires="stale AND listed IS NULL")


def summarize_retirement_by_vendor(
    products: DataFrame, entries: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the share of each vendor's active products that importing ``entries`` from ``files`` would retire."""
    active_products = assign(
        with_retirement_flag(products, entries, files),
        vendor_name="coalesce(vendor_name, '')",
    )
    counts = aggregate(
        active_products,
        ["vendor_name"],
        n_active="count(*)",
        n_retired="count_if(retires)",
    )
    return counts.selectExpr("*", "n_retired / n_active AS retired_share")


def get_flagged_products(
    products: DataFrame, variants: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the products flagged for removal, with their variant counts and last source file."""
    flagged = products.filter("to_remove").join(
        count_variants(variants), "product_id", "left"
    )
    return join_lookup(
        flagged, files.selectExpr("file_id", "file_name", "run_date"), "file_id"
    ).selectExpr(
        "product_id",
        "product_code",
        "name",
        "vendor_name",
        *null_safe_flags("active"),
        "coalesce(n_variants, 0) AS n_variants",
        "coalesce(n_active_variants, 0) AS n_active_variants",
        "file_name AS last_file_name",
        "run_date AS last_run_date",
    )


def _with_stale_flag(records: DataFrame, current_files: DataFrame) -> DataFrame:
    file_lookup = current_files.selectExpr("file_id", "false AS stale")
    return assign(
        join_lookup(records, file_lookup, "file_id"), stale="coalesce(stale, true)"
    )


def _policy_flag_exprs(policy: str) -> dict[str, str]:
    active, to_remove = STALE_POLICIES[policy]
    return {"active": f"NOT stale OR {active}", "to_remove": f"stale AND {to_remove}"}
