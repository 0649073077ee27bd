"""Traffic-density analytics on Spark, from vehicle count ingestion to request scoring."""

__version__ = "0.2.0"
