"""shelfwise: clean, store and analyse an online book shop's exports on Spark.

The package is organised the way the work flows:

* ``functions``  column expressions: missing tokens, strict casts, date checks, UTC day math
* ``sources``    reading the exports (Parquet or CSV) and the stored clean tables
* ``operators``  table-level building blocks: cleaning rules, enrichment, dedupe, merges,
                 basket mining, sketches
* ``plans``      the jobs and reports built from those blocks
* ``streaming``  Structured Streaming versions of the ingest and upsert jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
