"""End-to-end jobs: each reads fleet tables, applies operators, writes any outputs, and returns its result.

Every job takes a Spark session and the `Location` of the tables. Jobs that write output also take `output_dir`, which
defaults to a new directory under `spark.checkpoint.dir`.

Each job module has a matching `_sql` module that computes the same results in plain DuckDB SQL, without regard to
scale. These queries are the reference implementations that the jobs are tested against.
"""
