"""Analyses, organized into one package per domain. Every package has the same structure:

- modules of DataFrame-to-DataFrame transformations;
- `jobs`: command-line entry points that take input and output paths;
- `queries`: functions of `(spark, data_dir)` that compute each result from a directory of tables;
- `sql`: independent DuckDB SQL implementations of the exact results, used as test references.
"""
