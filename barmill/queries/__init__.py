"""Predefined reports and job runs over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job use a new
scratch directory, so they never modify production data. The ``*_sql`` modules define the same
results in plain DuckDB SQL, as readable reference implementations that the tests compare against.
"""
