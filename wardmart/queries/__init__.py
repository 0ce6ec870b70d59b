"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a directory of input tables (see :mod:`wardmart.sources.inputs`) and is never
modified. A query that writes tables runs its job on a new warehouse under the cluster's shared
directory.

Each module has a companion ``_sql`` module with equivalent DuckDB SQL. The tests compare each
query against this reference implementation, which is not designed to scale.
"""
