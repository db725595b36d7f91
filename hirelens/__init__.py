"""hirelens: job-posting analytics on Spark.

Extracts postings from stored listing pages, archives and replays CSV
snapshots, deduplicates and merges them into a current-state warehouse table,
parses salary text, classifies titles by role and seniority and reports skill
demand and pay, with data-quality checks that gate publishing.

Subpackages:
  functions  column expressions (keys, salary parsing, skills, title rules)
  operators  DataFrame -> DataFrame building blocks
  sources    reading and writing tables, lake CSV files and snapshots
  plans      composed jobs (replays, loads, the nightly transform, reports)
  streaming  incremental loads and streaming counts
"""

__version__ = "0.1.0"
