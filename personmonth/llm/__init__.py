"""Operators that prepare a text corpus for training a language model.

Each operator takes and returns a DataFrame. Documents have an integer ``doc_id`` and a ``text``
column. All other columns pass through unchanged, unless a result column of the same name replaces
them. Intermediate tables are written to ``spark.checkpoint.dir``.
"""
