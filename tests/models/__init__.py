"""Brute-force reference implementations of the queries in plain Python.

They use whole strings and nested loops, with no bucketing or binning. A function named after a query
returns its expected rows. For queries with more than one valid result, ``check_<query>`` asserts the
invariants that the output must satisfy.
"""
