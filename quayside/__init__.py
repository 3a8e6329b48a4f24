"""Load, curate and analyse customs export declarations on Apache Spark."""

__version__ = "0.2.0"
