"""Risk scoring and per-ride insurance pricing for bike-share systems, on Apache Spark."""

__version__ = "0.1.0"
