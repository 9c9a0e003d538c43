"""Expressions for parsing image URLs and classifying their HTTP responses."""


def is_web_url(url: str) -> str:
    """True for a URL that starts with http:// or https://."""
    return f"(startswith({url}, 'http://') OR startswith({url}, 'https://'))"


def extract_host(url: str) -> str:
    """Extract the host (everything between the scheme and the next slash), or '' for a non-HTTP(S) URL."""
    return f"if({is_web_url(url)}, split_part({url}, '/', 3), '')"


# Evaluated on a URL and its HTTP response: the reason the image fetch failed, or null on success.
FETCH_ERROR = f"""CASE
    WHEN http_status = 200 AND startswith(content_type, 'image/') AND length(content) > 0 THEN NULL
    WHEN NOT {is_web_url("url")} THEN 'bad_scheme'
    WHEN http_status IS NULL THEN 'no_answer'
    WHEN http_status <> 200 THEN 'http_error'
    ELSE 'not_an_image'
END"""
