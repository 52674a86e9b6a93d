"""reelhouse: staging, ranking, upserts and streaming ingest for movie, rating and tag data on Spark."""

__version__ = "0.1.0"
