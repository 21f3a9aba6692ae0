"""strata: turn feeds of fetched JSON documents into a relational warehouse with Spark.

Layers, each a set of DataFrame functions:

* ``functions``  column expressions: parsing, pruning and rotating documents, URLs, audit stamps.
* ``operators``  reusable DataFrame -> DataFrame steps: validation, first-fetch-wins, flattening,
  surrogate ids, NOT NULL guards, neighbour gaps, pivots.
* ``sources``    reading fetch tables and JSON folders, landing, staging, fetching URLs.
* ``plans``      the feed and table specs, the twelve loaders, the marts, quality reports and the
  end-to-end jobs.
* ``streaming``  the same work as Structured Streaming queries with checkpoints.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
