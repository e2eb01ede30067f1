"""Tables, jobs and queries for the online sales warehouse, built on the operators.

In each subpackage, `queries` contains functions that take a SparkSession and a data directory and
return a DataFrame. Queries that modify tables run on a working copy. `sql` contains independent
DuckDB SQL reference implementations that the tests compare against.
"""
