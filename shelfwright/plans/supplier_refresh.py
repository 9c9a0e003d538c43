"""Derive vendors and supplier prices from products and their costs."""

from pyspark.sql import DataFrame

from shelfwright.operators.costs import with_costs
from shelfwright.operators.suppliers import (
    create_missing_vendors,
    rebuild_supplier_prices,
)
from shelfwright.sources.catalog import Catalog, Company
from shelfwright.sources.snapshot import Append
from shelfwright.toolkit.workspace import run_in_parallel


def refresh_supplier_prices(
    catalog: Catalog, products: DataFrame, company: Company | None = None
) -> Catalog:
    """Create any missing vendors for ``products`` and rebuild their supplier prices."""
    company, last_ids = run_in_parallel(
        catalog.spark,
        lambda: company or catalog.main_company(),
        lambda: catalog.last_ids("partner_id", "price_id"),
    )
    staged = catalog.write(
        partners=Append(
            create_missing_vendors(
                catalog.get("partners"), products, last_ids["partner_id"]
            )
        )
    )
    prices = rebuild_supplier_prices(
        staged.get("supplier_prices"),
        products,
        with_costs(
            staged["product_variants"], staged["variant_costs"], company.company_id
        ),
        staged["partners"],
        company.company_id,
        company.currency,
        last_ids["price_id"],
    )
    return staged.publish(supplier_prices=prices)
