"""Reusable Spark SQL expressions. None depends on the session time zone or starts a Python worker.

Each function takes column names or expressions as SQL strings and returns a SQL string for ``selectExpr``,
``where`` and ``expr``. A string needs one JVM call where ``Column`` operators need dozens, which
saves seconds when building a large plan such as a fact table's.
"""
