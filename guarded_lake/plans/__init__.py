"""Data lake jobs, grouped by domain.

Each module has two layers: core logic that operates on a `Lake`, `Records` or DataFrames, and thin
`(spark, data_dir)` entry points that run it on a directory of Parquet tables. Where an entry point's result
can be expressed in SQL, a `.sql` file of the same name is stored alongside it.
"""
