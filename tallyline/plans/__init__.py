"""Batch jobs, organised into one package per domain.

Each package has up to three layers:

- composable DataFrame transformations, which contain the business logic;
- `run_*` entry points, which read input paths, write output paths and are exposed by the CLI;
- `queries`, which exposes each job as `query(spark, data_dir)` to run against a data directory.
"""
