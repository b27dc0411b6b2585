"""tidemark: Spark jobs that prepare and synchronize CRM and parts-quoting records.

The package is organised by role:

* ``sources``   - readers and writers for the tables, landed feeds and exports.
* ``functions`` - column expressions (text cleaning, bid-text extraction, name similarity).
* ``operators`` - DataFrame-to-DataFrame building blocks (dedup, profiles, pivots,
  joins, bulk mutations, fuzzy matching, catalog lookups).
* ``plans``     - the jobs users run; each takes a SparkSession and the folder that
  holds the input tables and returns the result DataFrame.
* ``streaming`` - Structured Streaming jobs over the product change-event feed.
"""

__all__ = ["session"]
