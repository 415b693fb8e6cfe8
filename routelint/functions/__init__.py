"""Scalar helpers that build Spark SQL expression strings.

Expressions are composed as strings and passed whole to ``selectExpr`` or ``where``. They read like
the SQL predicates in a check catalogue, and need one JVM call instead of one per operator.
Only column names, numbers and dates are interpolated; arbitrary text is passed through ``lit``.
"""
