"""Load, score and analyse app-store reviews on Apache Spark."""

__version__ = "0.1.0"
