"""Scalar functions built as Spark SQL expression strings.

Each function takes SQL expressions and returns one, for ``selectExpr``, ``where`` or ``expr``. Flow tables
are wide, and a SQL string costs one JVM call per column, whereas a tree of ``Column`` objects costs dozens.
"""
