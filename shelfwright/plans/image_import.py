"""Download product images into the catalog.

``product_images`` maps each product to an image digest, and ``image_contents`` stores the bytes, deduplicated
by digest. A placeholder shared by millions of products is therefore fetched and stored only once.
"""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfwright.operators.images import (
    IMAGE_BATCH_SIZE,
    IS_PENDING,
    ImageSource,
    apply_fetch_results,
    fetch_images,
    count_products_by_url,
)
from shelfwright.sources.catalog import Catalog
from shelfwright.sources.snapshot import Append, Upsert
from shelfwright.toolkit.relational import join_lookup
from shelfwright.toolkit.workspace import run_in_parallel, materialize

# A long queue is split into this many commits, so an interruption loses at most a sixteenth of the downloads.
_MAX_COMMITS = 16


def download_images(
    catalog: Catalog, products: DataFrame, source: ImageSource
) -> Catalog:
    """Fetch images for the given product rows and publish them together with the updated image flags."""
    company, fetch_results = run_in_parallel(
        catalog.spark,
        catalog.main_company,
        lambda: materialize(
            fetch_images(count_products_by_url(products).selectExpr("url"), source)
        ),
    )
    contents = fetch_results.filter("error IS NULL").selectExpr("image_md5", "content")
    logo_md5 = logo_size = None
    if company.logo is not None:
        logo_md5 = hashlib.md5(company.logo, usedforsecurity=False).hexdigest()
        logo_size = len(company.logo)
        contents = contents.union(
            catalog.spark.range(1, numPartitions=1).select(
                lit(logo_md5), lit(company.logo)
            )
        )
    new_contents = contents.dropDuplicates(["image_md5"]).join(
        catalog.get("image_contents"), "image_md5", "left_anti"
    )
    updated_products = apply_fetch_results(products, fetch_results, logo_md5, logo_size)
    product_images = updated_products.selectExpr(
        "product_id",
        "image_url",
        "_image.*",
        "image_failed AS is_fallback",
        "_error AS error",
    )
    return catalog.publish(
        products=Upsert(updated_products, ["product_id"]),
        product_images=Upsert(product_images, ["product_id"]),
        image_contents=Append(new_contents),
    )


def drain_queue(
    catalog: Catalog, source: ImageSource, num_commits: int | None = 1
) -> list[Catalog]:
    """Download all pending images and return the catalog snapshot after each commit.

    URLs are hash-partitioned into ``num_commits`` buckets that are committed separately, so an interrupted job
    keeps its completed buckets and the next run resumes with the images still pending. If ``num_commits`` is
    None, it is derived from the queue length.
    """
    pending = catalog["products"].filter(IS_PENDING)
    if num_commits is None:
        num_commits = min(pending.count() // IMAGE_BATCH_SIZE + 1, _MAX_COMMITS)
    if num_commits < 1:
        raise ValueError(f"the queue needs at least one commit, not {num_commits}")
    if num_commits > 1:
        pending = materialize(pending)
    snapshots = []
    for bucket in range(num_commits):
        bucket_filter = (
            f"pmod(xxhash64(image_url), {num_commits}) = {bucket}"
            if num_commits > 1
            else "true"
        )
        catalog = download_images(catalog, pending.filter(bucket_filter), source)
        snapshots.append(catalog)
    return snapshots


def load_stored_images(catalog: Catalog) -> DataFrame:
    """Return each product's image metadata joined with the image bytes."""
    return join_lookup(
        catalog.get("product_images"), catalog.get("image_contents"), "image_md5"
    )
