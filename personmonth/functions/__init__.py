"""Scalar and aggregate expressions composed entirely of Spark built-ins.

Each function takes Spark SQL expression strings (including plain column names) and returns one, so
calls can be nested and passed to ``selectExpr``, ``where``, ``F.expr`` and ``spark.sql``. A SQL
string needs a single JVM call, whereas a ``Column`` tree needs several per node.
"""
