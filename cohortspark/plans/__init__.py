"""Batch jobs that read tables or files, apply operators, then export and return the result.

Jobs that read warehouse tables are called as ``job(spark, data_dir, **parameters)``. Jobs that
export accept an ``output_dir``; by default they write to a new directory under the shared
checkpoint directory and log its path. Each module has a matching ``<module>_sql`` with an
independent DuckDB SQL reference implementation, which the tests compare results against.
"""
