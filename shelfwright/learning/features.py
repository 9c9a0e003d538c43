"""SQL expressions that extract model features from products."""

from collections.abc import Sequence

TEXT_FEATURE_COLUMNS = ("name", "description", "categ_one", "categ_two")

# Hold out every fifth product from training so that each model's accuracy can be measured.
IS_HELD_OUT = "product_id % 5 = 0"


def words(text_columns: Sequence[str]) -> str:
    """Return a SQL expression for the distinct lowercase words in the given text columns."""
    return f"array_distinct(flatten({_tokenize_texts(text_columns)}))"


def unigrams_and_bigrams(text_columns: Sequence[str]) -> str:
    """Like ``words``, but include bigrams: 'glass pipette' is more informative than its two unigrams."""
    bigrams = "transform(slice(words, 2, size(words)), (word, i) -> concat(words[i], ' ', word))"
    return f"array_distinct(flatten(transform({_tokenize_texts(text_columns)}, words -> concat(words, {bigrams}))))"


def categorical_features(columns: Sequence[str]) -> str:
    """Return a SQL expression for an array with one ``name=value`` feature per column."""
    return (
        "array("
        + ", ".join(
            f"concat('{name}=', lower(coalesce({name}, '')))" for name in columns
        )
        + ")"
    )


def _tokenize_texts(text_columns: Sequence[str]) -> str:
    tokens_expr = r"regexp_extract_all(lower(coalesce(text, '')), r'[\p{L}\p{N}]+', 0)"
    return f"transform(array({', '.join(text_columns)}), text -> {tokens_expr})"
