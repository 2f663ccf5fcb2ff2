"""Minimal example queries, one per building block, with the signature `query(spark, data_dir)`.

Each demonstrates a source, function or operator in isolation and serves as a template for new jobs.
"""
