"""Catalog logic implemented as DataFrame transformations.

Merge operators return the updated state of a table. Their underscore-prefixed columns hold change metadata
for each row.
"""
