"""macrolake: economic-indicator pipelines as Spark DataFrame jobs.

The package lands API replies as dated capture documents, validates and merges
them into a fact table that flags revised values, scores load quality, and
derives the modelling layers (staging, changes, recession signal, dashboard
mart) plus analytics over many series at once.

Layout:
  functions/  column expressions (parsing, rounding, labels, key parsing)
  operators/  DataFrame -> DataFrame building blocks
  sources/    table reads, JSON capture sinks and scans, stored tables
  plans/      whole jobs that read a folder of tables and return a DataFrame
  streaming/  Structured Streaming jobs over landing captures
"""

__version__ = "0.1.0"
