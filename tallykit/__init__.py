"""tallykit: batch and streaming analytics over raw text exports, on Spark.

The library turns raw line-based exports (rating files, film catalogues,
subject mark files, book text, glossaries, name lists, weather feeds and
integer bags) into typed tables and answers per-key statistics, word
frequencies, top-k, sampling and GCD questions over them.  Every job is a
plain function from DataFrames (or a folder of Parquet tables) to a
DataFrame, so Catalyst plans the whole pipeline: filters and column pruning
reach the scans, aggregates run partially before each shuffle, and only
the greatest-common-divisor helper leaves the JVM (through Arrow batches).

Layout:

* ``functions``  column expressions: whitespace, tokens, literal parsing,
  rounding, GCD.
* ``sources``    table readers, raw-line parsers and file sinks.
* ``operators``  reusable DataFrame operators (aggregates, ranking,
  sampling, positional indexing, banding, sets).
* ``plans``      the jobs, one module per domain.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
