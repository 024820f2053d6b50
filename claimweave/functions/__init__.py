"""Spark SQL expression strings shared by the DataFrame jobs and the SQL table functions."""
