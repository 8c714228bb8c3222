"""Structured Streaming jobs: continuous ingest, counts, sessions and upserts.

Every job reads a folder of Parquet files as a stream under a declared
schema, keeps its progress in a checkpoint folder, and can be stopped and
restarted at any point without losing or repeating rows.
"""
