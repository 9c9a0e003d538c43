"""Streaming jobs over the shop's request log.

Requests are deduplicated by id, no matter how often or how late they are delivered, so the ids stay in Spark's
state store without a watermark. A large log needs the RocksDB state store provider, which ``build_session``
selects on a cluster.
"""

from pyspark.sql import DataFrame

from shelfwright.functions.shop import IS_SAVE_REQUEST
from shelfwright.operators.images import (
    NEEDS_FETCH_ON_REQUEST,
    ImageSource,
    fetch_images,
    resolve_requested_products,
)
from shelfwright.operators.storefront import with_cart
from shelfwright.sources.catalog import Catalog
from shelfwright.sources.snapshot import Append, Upsert
from shelfwright.streaming.runner import run_available_now
from shelfwright.toolkit.relational import aggregate, join_lookup


def count_hidden_carts(catalog: Catalog, requests: DataFrame) -> Catalog:
    """Count requests with a hidden cart per company and hour, and upsert the counts into ``hidden_cart_hourly``."""
    flagged_requests = with_cart(requests, catalog["companies"], "inner").selectExpr(
        "request_id",
        "company_id",
        "kind",
        "can_buy",
        "window(requested_at, '1 hour').start AS hour_start",
    )
    hourly = aggregate(
        flagged_requests.dropDuplicates(["request_id"]),
        ["company_id", "hour_start"],
        n_requests="count(*)",
        n_hidden="count_if(NOT can_buy)",
        n_hidden_saves=f"count_if(NOT can_buy AND {IS_SAVE_REQUEST})",
    )

    def apply_batch(current: Catalog, updated_counts: DataFrame) -> Catalog:
        return current.write(
            hidden_cart_hourly=Upsert(updated_counts, ["company_id", "hour_start"])
        )

    return run_available_now(
        catalog,
        "hidden_carts",
        hourly,
        apply_batch,
        ["hidden_cart_hourly"],
        output_mode="update",
    )


def fetch_requested_images(
    catalog: Catalog, requests: DataFrame, source: ImageSource
) -> Catalog:
    """Count the requests for each missing image in ``image_demand``, and fetch it into ``requested_images``.

    ``requested_images`` also records failures, so no URL is fetched twice, even across restarts.
    """
    products_to_fetch = catalog["products"].filter(
        f"{NEEDS_FETCH_ON_REQUEST} AND image_url <> ''"
    )
    pending_urls = products_to_fetch.selectExpr("product_id", "image_url AS url")

    def apply_batch(current: Catalog, batch_df: DataFrame) -> Catalog:
        matched = join_lookup(
            resolve_requested_products(batch_df, current["product_variants"]),
            pending_urls,
            "product_id",
            "inner",
        )
        demand = aggregate(
            matched,
            ["url"],
            first_requested_at="min(requested_at)",
            n_requests="count(*)",
        )
        if "image_demand" in current:
            combined = (
                current["image_demand"]
                .join(demand, "url", "left_semi")
                .unionByName(demand)
            )
            demand = aggregate(
                combined,
                ["url"],
                first_requested_at="min(first_requested_at)",
                n_requests="sum(n_requests)",
            )
        staged = current.write(image_demand=Upsert(demand, ["url"]))
        urls = staged.written["image_demand"].selectExpr("url")
        if "requested_images" in staged:
            urls = urls.join(staged["requested_images"], "url", "left_anti")
        return staged.write(requested_images=Append(fetch_images(urls, source)))

    projected = requests.selectExpr(
        "request_id", "requested_at", "kind", "product_id", "variant_id"
    )
    image_requests = projected.filter("kind = 'image'").dropDuplicates(["request_id"])
    return run_available_now(
        catalog,
        "image_requests",
        image_requests,
        apply_batch,
        ["image_demand", "requested_images"],
    )
