"""Builders for scalar Spark SQL expression strings.

Each function takes column names or other expressions and returns an expression. SQL strings work
the same in ``selectExpr``, in ``where``, inside SQL lambdas and on streams, and a projection of
thirty parsed columns costs one JVM call per column rather than dozens.
"""
