"""Reusable transformations that take and return DataFrames.

Many accept a ``scope``: grouping columns, such as a fold or a month, that split the input into
independent groups, all of which are processed in a single query plan.
"""
