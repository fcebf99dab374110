"""Workloads, organized as one package each.

Each package contains DataFrame transformations, jobs that handle their input and output,
``queries`` that run either on a directory of tables, and ``expected_sql``: equivalent DuckDB SQL
used to verify the results independently.
"""
