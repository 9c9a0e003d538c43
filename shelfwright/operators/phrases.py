"""Match search phrases to products using an n-gram index to avoid a cross join.

A text can contain a phrase only if each of the phrase's character n-grams appears in one of its words. Each
phrase uses its rarest n-gram as a blocking key: equi-joins from n-grams to words to products yield the only
candidates to check. N-grams are extracted from the vocabulary, which is much smaller than the texts.
"""

from pyspark.sql import DataFrame

from shelfwright.functions.phrases import (
    contains_phrase,
    phrase_pattern,
    required_ngrams,
    char_ngrams,
    distinct_words,
)
from shelfwright.toolkit.relational import aggregate, join_lookup
from shelfwright.toolkit.workspace import materialize

SEARCH_COLUMNS = ("name", "description", "description_sale")


def find_phrase_hits(phrases: DataFrame, products: DataFrame) -> DataFrame:
    """Return (``phrase``, ``product_id``, ``in_name``) matches for distinct, lowercase ``phrases``.

    A product matches if the phrase occurs in any of its ``SEARCH_COLUMNS``.
    """
    texts = products.selectExpr(
        "product_id", *(f"lower({column}) AS {column}" for column in SEARCH_COLUMNS)
    )
    words = texts.selectExpr(
        "product_id", f"explode({distinct_words(*SEARCH_COLUMNS)}) AS word"
    )
    phrase_ngrams = phrases.selectExpr(
        "phrase", f"explode({required_ngrams('phrase')}) AS gram"
    )
    ngram_index = materialize(_build_ngram_index(words, phrase_ngrams))
    rarest_ngrams = _select_rarest_ngrams(phrase_ngrams, ngram_index)

    candidate_words = join_lookup(
        ngram_index.drop("n_products"),
        rarest_ngrams.selectExpr("gram").distinct(),
        "gram",
        "left_semi",
    )
    product_ngrams = (
        join_lookup(words, candidate_words, "word", "inner")
        .selectExpr("product_id", "gram")
        .distinct()
    )
    candidates = join_lookup(
        join_lookup(product_ngrams, rarest_ngrams, "gram", "inner"),
        texts,
        "product_id",
        "inner",
    )
    in_name, *in_descriptions = (
        contains_phrase(column, "phrase", "pattern") for column in SEARCH_COLUMNS
    )
    hits = candidates.filter(" OR ".join([in_name, *in_descriptions]))
    return hits.selectExpr("phrase", "product_id", f"{in_name} AS in_name")


def count_hits(requests: DataFrame, products: DataFrame) -> DataFrame:
    """For each raw search phrase, count its requests and the ``products`` matched by name and by any search column."""
    searches = requests.filter("kind = 'search' AND phrase <> ''").selectExpr(
        "phrase AS typed", "request_id"
    )
    request_counts = aggregate(
        searches, ["typed"], n_requests="count(DISTINCT request_id)"
    )
    phrases = materialize(request_counts.selectExpr("*", "lower(typed) AS phrase"))
    hits = find_phrase_hits(phrases.selectExpr("phrase").distinct(), products)
    hit_counts = aggregate(
        hits, ["phrase"], n_by_name="count_if(in_name)", n_by_any="count(*)"
    )
    return join_lookup(phrases, hit_counts, "phrase").selectExpr(
        "typed AS phrase",
        "n_requests",
        "coalesce(n_by_name, 0) AS n_by_name",
        "coalesce(n_by_any, 0) AS n_by_any",
    )


def _build_ngram_index(words: DataFrame, phrase_ngrams: DataFrame) -> DataFrame:
    """Build an inverted index from each phrase n-gram to the words containing it, with product counts per word."""
    vocabulary = aggregate(words, ["word"], n_products="count(*)")
    word_ngrams = vocabulary.selectExpr("*", f"explode({char_ngrams('word')}) AS gram")
    return join_lookup(
        word_ngrams, phrase_ngrams.selectExpr("gram").distinct(), "gram", "left_semi"
    )


def _select_rarest_ngrams(
    phrase_ngrams: DataFrame, ngram_index: DataFrame
) -> DataFrame:
    """Return each phrase with its least frequent n-gram and its match pattern."""
    frequencies = aggregate(ngram_index, ["gram"], n_uses="sum(n_products)")
    rarest_ngrams = aggregate(
        join_lookup(phrase_ngrams, frequencies, "gram"),
        ["phrase"],
        gram="min(struct(coalesce(n_uses, 0), gram)).gram",
    )
    return rarest_ngrams.selectExpr("*", f"{phrase_pattern('phrase')} AS pattern")
