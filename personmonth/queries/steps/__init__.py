"""Queries that run individual job steps in isolation.

They expose the intermediate data between stages and demonstrate how to use each operator.
"""
