"""Batch jobs and reports, composed from the operators.

Functions ending in ``_job`` take input paths and an output directory, write their results there
and return the main result. The others take ``(spark, data_dir)`` and run on a site's ``Dataset``
with default settings; if they run a job, its output goes to the cluster's shared directory.

Each module has a ``*_sql`` counterpart with reference DuckDB queries for the tests.
"""
