"""Payment fraud scoring on Apache Spark: ingest, profile, train, score and report."""

__version__ = "0.1.0"
