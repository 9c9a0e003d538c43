"""Search phrase matching with wildcards: % matches zero or more characters and _ matches exactly one."""

NGRAM_LENGTH = 4


def phrase_pattern(phrase: str) -> str:
    """Convert a wildcard phrase to a regex, or return null if it has no wildcards.

    Segments between % wildcards become atomic groups. Each commits to its earliest match, which is always
    a valid choice, so user input cannot cause catastrophic backtracking.
    """
    escaped = rf"regexp_replace({phrase}, r'[\p{{Punct}}&&[^%_]]', r'\\$0')"
    segments = f"replace(replace({escaped}, '_', '.'), '%', ')(?>.*?')"
    return rf"if({phrase} RLIKE '[%_]', concat(r'(?s)\A(?>.*?', {segments}, ')'), NULL)"


def contains_phrase(text: str, phrase: str, pattern: str) -> str:
    """True if the text contains the phrase. ``pattern`` is the result of ``phrase_pattern(phrase)``."""
    return f"coalesce(if({pattern} IS NULL, contains({text}, {phrase}), {text} RLIKE {pattern}), false)"


def distinct_words(*texts: str) -> str:
    """Return the distinct space-separated words in the given texts, always including the empty string."""
    return f"array_distinct(split(concat_ws(' ', '', {', '.join(texts)}), ' '))"


def char_ngrams(word: str) -> str:
    """Return a word's distinct n-grams of up to ``NGRAM_LENGTH`` characters. An empty word yields one empty n-gram."""
    windows = f"regexp_extract_all({word}, '(?s)(?=(.{{1,{NGRAM_LENGTH}}}))')"
    prefixes = ", ".join(
        f"left(window, {length})" for length in range(1, NGRAM_LENGTH + 1)
    )
    ngrams = (
        f"array_distinct(flatten(transform({windows}, window -> array({prefixes}))))"
    )
    return f"if({word} = '', array(''), {ngrams})"


def required_ngrams(phrase: str) -> str:
    """Return the n-grams that a text's words must contain for the phrase to match. There is always at least one."""
    start_positions = f"sequence(1, greatest(length(part) - {NGRAM_LENGTH - 1}, 1))"
    ngrams = (
        f"transform({start_positions}, start -> substring(part, start, {NGRAM_LENGTH}))"
    )
    return f"array_distinct(flatten(transform(split({phrase}, '[ %_]'), part -> {ngrams})))"
