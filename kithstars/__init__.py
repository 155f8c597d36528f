"""Friend-graph and business-review analytics on Apache Spark."""

__version__ = "0.1.0"
