"""Image source backed by a table, such as a mirror or a crawl of the vendors' hosts."""

from pyspark.sql import DataFrame

from shelfwright.operators.images import ImageSource


def create_table_source(responses: DataFrame) -> ImageSource:
    """Create a source that looks up URLs in a table of (``url``, ``http_status``, ``content_type``, ``content``)."""
    return lambda urls: urls.join(responses, "url", "left")
