"""Readers and writers for files and stored tables. Every location may be a local path or any Hadoop-supported URI."""
