"""General-purpose Spark utilities with no dependency on the catalog."""
