"""Batch evaluation of storefront searches.

A search is a conjunction of conditions: a phrase, a category, and one per group of selected facets. A product
satisfies a condition if it matches any of the condition's terms. Each search generates candidates from its most
selective condition, then checks the remaining conditions with joins keyed on the product.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from shelfwright.functions.shop import IS_SALEABLE
from shelfwright.operators.categories import (
    build_category_closure,
    join_category_ancestors,
)
from shelfwright.operators.phrases import find_phrase_hits
from shelfwright.schemas import OPTION_LINKS
from shelfwright.toolkit.relational import aggregate, join_lookup
from shelfwright.toolkit.workspace import run_in_parallel, materialize

PAGE_SIZE = 20

_SEARCH_KEY = ["phrase", "in_description", "category_id", "facets"]
_TERM_KEY = ["kind", "scope", "value"]


def get_search_requests(requests: DataFrame) -> DataFrame:
    """Return the search requests in the log, with null parameters replaced by their defaults."""
    return requests.filter("kind = 'search'").selectExpr(
        "request_id",
        "coalesce(phrase, '') AS phrase",
        "coalesce(in_description, true) AS in_description",
        "coalesce(category_id, '') AS category_id",
        "coalesce(facets, array()) AS facets",
    )


def deduplicate_searches(requests: DataFrame) -> DataFrame:
    """Return the distinct searches in the log, each with its lowest ``request_id`` as ``search_id``."""
    return materialize(
        aggregate(
            get_search_requests(requests), _SEARCH_KEY, search_id="min(request_id)"
        )
    )


def execute_searches(
    searches: DataFrame,
    products: DataFrame,
    options: DataFrame,
    categories: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per search and matching saleable product, with the product's ``keep`` columns.

    Single-term searches have the largest result sets, so they are resolved with one join and no further shuffle.
    """
    single_term_searches, postings, multi_term_matches = _evaluate_searches(
        searches, products, options, categories, keep
    )
    single_term_matches = join_lookup(
        postings, single_term_searches, _TERM_KEY, "inner"
    )
    return single_term_matches.selectExpr("search_id", "product_id", *keep).unionByName(
        multi_term_matches
    )


def find_products(
    products: DataFrame,
    options: DataFrame,
    categories: DataFrame,
    phrase: str = "",
    in_description: bool = True,
    category_id: str = "",
    facets: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Return the saleable products that match a single search."""
    schema = f"search_id bigint, phrase string, in_description boolean, category_id string, facets {OPTION_LINKS}"
    search = products.sparkSession.createDataFrame(
        [(0, phrase, in_description, category_id, list(facets))], schema
    )
    return products.join(
        execute_searches(materialize(search), products, options, categories),
        "product_id",
        "left_semi",
    )


def get_first_pages(
    requests: DataFrame,
    products: DataFrame,
    options: DataFrame,
    categories: DataFrame,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the result count and first page of each search request, sorted by ascending price.

    Single-term searches use per-term aggregates, so their matches are never expanded per search. Multi-term
    matches are aggregated as they are produced.
    """
    searches = deduplicate_searches(requests)
    single_term_searches, postings, multi_term_matches = _evaluate_searches(
        searches, products, options, categories, ["list_price"]
    )
    single_term_pages = join_lookup(
        single_term_searches,
        _get_first_page_per_key(postings, _TERM_KEY, page_size),
        _TERM_KEY,
        "inner",
    )
    pages = single_term_pages.selectExpr("search_id", "page", "n_results").unionByName(
        _get_first_page_per_key(multi_term_matches, ["search_id"], page_size)
    )
    results = searches.join(pages, "search_id")
    return join_lookup(
        get_search_requests(requests).distinct(), results, _SEARCH_KEY
    ).selectExpr(
        "request_id",
        "coalesce(n_results, 0) AS n_results",
        "coalesce(page, array()) AS first_page",
    )


def _evaluate_searches(
    searches: DataFrame,
    products: DataFrame,
    options: DataFrame,
    categories: DataFrame,
    keep: Sequence[str],
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the single-term searches, the postings for each term, and the matches of multi-term searches."""
    terms = _extract_search_terms(searches)
    saleable = products.filter(IS_SALEABLE)
    product_terms = _build_product_postings(terms, saleable, options, categories)
    product_details = saleable.selectExpr("product_id", *keep)
    postings = materialize(
        join_lookup(product_terms, product_details, "product_id", "inner")
    )
    multi_term_matches = join_lookup(
        _intersect_postings(terms.filter("n_terms > 1"), postings),
        product_details,
        "product_id",
        "inner",
    )
    return terms.filter("n_terms = 1"), postings, multi_term_matches


def _get_first_page_per_key(
    matches: DataFrame, keys: list[str], page_size: int
) -> DataFrame:
    """Return ``n_results`` and a ``page`` of the lowest-priced products for each key.

    Spark applies the rank limit in every map task before the shuffle, so a key that matches the whole catalog
    sends only one page per task to its window partition.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY list_price NULLS LAST, product_id)"
    cheapest = matches.selectExpr(*keys, "product_id", f"{rank_expr} AS place").filter(
        f"place <= {page_size}"
    )
    pages = aggregate(
        cheapest,
        keys,
        page="sort_array(collect_list(struct(place, product_id))).product_id",
    )
    return pages.join(aggregate(matches, keys, n_results="count(*)"), keys)


def _intersect_postings(terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the products that satisfy all conditions of each search, starting from the most selective one."""
    term_counts = join_lookup(
        terms, aggregate(postings, _TERM_KEY, n_products="count(*)"), _TERM_KEY
    )
    conditions = aggregate(
        term_counts,
        ["search_id", "condition_no"],
        n_products="coalesce(sum(n_products), 0)",
    )
    most_selective = aggregate(
        conditions,
        ["search_id"],
        leading_no="min(struct(n_products, condition_no)).condition_no",
        n_conditions="count(*)",
    )
    search_plan = materialize(terms.join(most_selective, "search_id"))
    candidates = join_lookup(
        postings, search_plan.filter("condition_no = leading_no"), _TERM_KEY, "inner"
    )
    # If a search has only one condition, check it against itself so the inner join does not drop its candidates.
    filter_terms = search_plan.filter("condition_no <> leading_no OR n_conditions = 1")
    candidate_terms = join_lookup(
        candidates.selectExpr("search_id", "product_id"),
        filter_terms,
        "search_id",
        "inner",
    )
    matched_terms = join_lookup(
        candidate_terms, postings, ["product_id", *_TERM_KEY], "left_semi"
    )
    match_counts = aggregate(
        matched_terms,
        ["search_id", "product_id", "n_conditions"],
        n_met="count(DISTINCT condition_no)",
    )
    return match_counts.filter("n_met >= n_conditions - 1").selectExpr(
        "search_id", "product_id"
    )


def _term_expr(condition_no: str, kind: str, scope: str, value: str) -> str:
    return f"struct({condition_no} AS condition_no, '{kind}' AS kind, {scope} AS scope, {value} AS value)"


def _extract_search_terms(searches: DataFrame) -> DataFrame:
    """Return one row per search, condition and term. A search without conditions gets a match-all term.

    Consecutive facets with the same attribute form one condition, numbered by the index of its first facet.
    """
    phrase_term = _term_expr(
        "-1", "phrase", "if(in_description, 'any', 'name')", "lower(phrase)"
    )
    category_term = _term_expr("-2", "category", "''", "category_id")
    is_group_start = (
        "j = 0 OR NOT facets[j].attribute_name <=> facets[j - 1].attribute_name"
    )
    group_start_index = f"array_max(filter(sequence(0, i), j -> {is_group_start}))"
    facet_term = _term_expr(
        group_start_index, "option", "facet.attribute_name", "facet.value_name"
    )
    terms_expr = f"""concat(
        if(phrase = '', array(), array({phrase_term})),
        if(category_id = '', array(), array({category_term})),
        transform(facets, (facet, i) -> {facet_term}))"""
    match_all_term = _term_expr("0", "saleable", "''", "''")
    return searches.selectExpr("search_id", f"{terms_expr} AS terms").selectExpr(
        "search_id",
        "greatest(size(terms), 1) AS n_terms",
        f"inline(if(size(terms) = 0, array({match_all_term}), array_distinct(terms)))",
    )


def _build_product_postings(
    terms: DataFrame, products: DataFrame, options: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build an inverted index of distinct (``product_id``, term) rows, limited to the requested terms."""
    phrases = terms.filter("kind = 'phrase'").selectExpr("value AS phrase").distinct()
    hits, ancestors = run_in_parallel(
        products.sparkSession,
        lambda: find_phrase_hits(phrases, products),
        lambda: build_category_closure(categories),
    )
    sources = [
        products.selectExpr(
            "product_id", "'saleable' AS kind", "'' AS scope", "'' AS value"
        ),
        hits.selectExpr(
            "product_id",
            "'phrase'",
            "explode(if(in_name, array('name', 'any'), array('any')))",
            "phrase",
        ),
        join_category_ancestors(products, ancestors).selectExpr(
            "product_id", "'category'", "''", "category_id"
        ),
        options.selectExpr("product_id", "'option'", "attribute_name", "value_name"),
    ]
    requested_terms = terms.selectExpr(*_TERM_KEY).distinct()
    return join_lookup(
        reduce(DataFrame.union, sources), requested_terms, _TERM_KEY, "left_semi"
    ).distinct()
