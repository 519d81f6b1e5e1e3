"""Structured Streaming jobs: raw loads and API replies processed as they arrive.

Each job reads Parquet files as they land in a source folder (in arrival order), keeps
its progress in a checkpoint folder, and writes to an output folder; ``result`` reads
the current answer back. Restarting a job with the same checkpoint resumes after the
last committed micro-batch without losing or repeating rows.
"""
