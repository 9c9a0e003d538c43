"""Per-run data quality metrics for feeds. The metric functions take raw feed rows with a ``run_date`` column."""

from pyspark.sql import DataFrame

from shelfwright.fields import FIELDS, Fields, select_fields_with_code
from shelfwright.functions.basics import is_blank
from shelfwright.functions.slots import any_slot
from shelfwright.operators.feeds import clean_cells, get_valid_rows, valid_row_expr
from shelfwright.operators.slots import unpivot_slots
from shelfwright.toolkit.relational import aggregate, assign

# Approximate quantiles have a relative rank error of at most 1/2000.
_QUANTILE_ACCURACY = 2000


def approx_distinct(expr: str) -> str:
    """Build a SQL aggregate for a HyperLogLog distinct count (0.8% standard error, sketch of at most 16 kB)."""
    sketch = f"hll_sketch_agg({expr}, 14)"
    # An unmerged sketch's estimate depends on input order. Union it with itself to make the result deterministic.
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"


def compute_vendor_scores(raw_rows: DataFrame) -> DataFrame:
    """Count the rows per run and vendor that are invalid, have no image, have no slot or are priced below cost."""
    flagged = raw_rows.selectExpr("*", f"{valid_row_expr()} AS good")
    cleaned = clean_cells(
        flagged,
        select_fields_with_code("vendor_name", "image_url", slots=True),
        ["run_date", "good"],
    )
    below_cost = any_slot(lambda n: f"list_{n} > 0 AND list_{n} < cost_{n}")
    return aggregate(
        assign(cleaned, vendor_name="coalesce(vendor_name, '')"),
        ["run_date", "vendor_name"],
        n_rows="count(*)",
        n_bad="count_if(NOT good)",
        n_codes="count(DISTINCT if(good, product_code, NULL))",
        n_no_image=f"count_if(good AND {is_blank('image_url')})",
        n_no_slot=f"count_if(good AND NOT {any_slot()})",
        n_below_cost=f"count_if(good AND {below_cost})",
    )


def profile_columns(raw_rows: DataFrame, fields: Fields = FIELDS) -> DataFrame:
    """Count null and empty values per run and field, and estimate the number of distinct non-empty values."""
    profile_structs = ", ".join(
        f"""struct(
            '{name}' AS field, count(*) AS n_rows, count(*) - count({name}) AS n_absent,
            count_if({name} = '') AS n_empty, {approx_distinct(f"nullif({name}, '')")} AS approx_distinct)"""
        for name in (field.name for field in fields)
    )
    return aggregate(
        raw_rows, ["run_date"], profiles=f"array({profile_structs})"
    ).selectExpr("run_date", "inline(profiles)")


def estimate_price_quantiles(raw_rows: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of positive list prices per run and vendor category."""
    valid_rows = get_valid_rows(
        raw_rows, select_fields_with_code("categ_one", slots=True), keep=["run_date"]
    )
    prices = unpivot_slots(
        valid_rows,
        ["run_date", "coalesce(categ_one, '') AS categ_one"],
        lambda n: f"list_{n} > 0",
    )
    quantiles = aggregate(
        prices,
        ["run_date", "categ_one"],
        n_prices="count(*)",
        q=f"percentile_approx(list_price, array(0.05, 0.5, 0.95), {_QUANTILE_ACCURACY})",
    )
    return quantiles.selectExpr(
        "run_date", "categ_one", "n_prices", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95"
    )
