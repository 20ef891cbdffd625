"""Preconfigured queries for every job. Each takes a SparkSession and a folder of input tables and returns a DataFrame.

Queries write any output to a new scratch path in the session's shared folder. To choose the output folder or other
options, call the job in ``plans`` or ``streaming`` directly.

A ``<QUERY>_SQL`` constant next to a query holds the equivalent DuckDB SQL, over views named after the
input tables. The tests check that both return the same result.
"""
