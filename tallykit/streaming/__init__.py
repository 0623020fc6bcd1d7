"""Structured Streaming jobs: tables read as file streams, results kept current.

Each job reads a folder (or glob) of Parquet files as a stream, keeps its
progress and state in a checkpoint folder, and writes every micro-batch to a
result table partitioned by batch id.  A replayed batch rewrites only its own
partition (dynamic partition overwrite), so a stop and restart at any point
neither loses nor double-counts a row.
"""
