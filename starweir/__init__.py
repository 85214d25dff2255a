"""Star-schema reports and audited JSON feed ingestion on Apache Spark."""

__version__ = "0.1.0"
