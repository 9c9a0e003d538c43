"""Variant costs per company."""

from pyspark.sql import DataFrame

from shelfwright.functions.basics import bigint, flag
from shelfwright.toolkit.numbering import with_new_ids
from shelfwright.toolkit.relational import aggregate, assign, join_lookup


def with_costs(
    variants: DataFrame, costs: DataFrame, company_id: int | None
) -> DataFrame:
    """Add the company's latest ``cost`` per variant, and ``has_cost`` to distinguish a null cost from a missing row."""
    latest_costs = aggregate(
        _filter_by_company(costs, company_id),
        ["variant_id"],
        cost="max_by(cost, cost_id)",
        has_cost="true",
    )
    return assign(
        variants.join(latest_costs, "variant_id", "left"), has_cost=flag("has_cost")
    )


def upsert_costs(
    costs: DataFrame, updates: DataFrame, company_id: int | None, last_id: int
) -> DataFrame:
    """Upsert one company's costs from ``updates`` by ``variant_id``, leaving all other rows unchanged.

    ``_action`` is 'updated', 'inserted' or 'kept', and ``_old_cost`` is the previous cost.
    """
    company_updates = assign(updates, company_id=bigint(company_id)).filter(
        "company_id IS NOT NULL"
    )
    incoming_costs = company_updates.selectExpr(
        "variant_id", "company_id", "struct(cost) AS quote"
    )
    existing = assign(
        join_lookup(costs, incoming_costs, ["variant_id", "company_id"]),
        cost="if(quote IS NULL, cost, quote.cost)",
        _old_cost="cost",
    ).selectExpr(
        *costs.columns, "_old_cost", "if(quote IS NULL, 'kept', 'updated') AS _action"
    )
    existing_keys = (
        _filter_by_company(costs, company_id).selectExpr("variant_id").distinct()
    )
    inserts = with_new_ids(
        company_updates.join(existing_keys, "variant_id", "left_anti"),
        "cost_id",
        ["variant_id"],
        last_id,
    )
    return existing.unionByName(
        inserts.selectExpr("*", "'inserted' AS _action"), allowMissingColumns=True
    )


def _filter_by_company(costs: DataFrame, company_id: int | None) -> DataFrame:
    return costs.filter(f"company_id = {bigint(company_id)}")
