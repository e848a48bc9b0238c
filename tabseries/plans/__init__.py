"""Predefined Spark jobs, one module per dataset.

A job is a function `(spark, data_dir, **options) -> DataFrame` that reads its tables from
`data_dir`. Jobs that also write files take an `output_dir`, which defaults to a new directory in
the shared scratch space. Each `*_sql` module holds independent DuckDB SQL reference queries for
the corresponding module's jobs, which the tests use to verify their results.
"""
