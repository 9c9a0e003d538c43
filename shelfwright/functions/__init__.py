"""Row-level catalog rules, written as Spark SQL expression strings.

Each function takes and returns SQL, for use in ``selectExpr``, ``where`` or ``expr``. Most rules apply to
thirty fields at once. SQL strings need a single Py4J call, whereas ``Column`` trees would need thousands.
"""
