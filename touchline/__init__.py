"""League results on Spark: validated ingestion, marts, reports, audits, streaming jobs and ratings."""

__version__ = "0.1.0"
