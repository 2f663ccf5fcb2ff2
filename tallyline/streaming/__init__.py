"""Streaming jobs that update their results incrementally as files arrive.

Each job is a function that takes streaming DataFrames and a directory and returns a `StreamJob`. The directory holds
both outputs and checkpoints, so rebuilding the job on it resumes processing without losing or duplicating rows.
"""
