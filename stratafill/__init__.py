"""Survey linkage, missing-data analysis and sensor gap filling on Apache Spark."""

__version__ = "0.2.0"
