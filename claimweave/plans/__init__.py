"""Batch jobs. Each takes ``(spark, source)`` plus keyword options and returns a DataFrame.

``source`` is a directory of Parquet tables or a :class:`~claimweave.Dataset`. Unless a job documents
otherwise, claims are deduplicated, fraud means ``is_fraud`` is true, strings are
compared exactly and nulls never match.

A module ``x_sql`` defines the expected results of module ``x`` as plain, unoptimized DuckDB SQL.
The tests compare every job against its reference query.
"""
