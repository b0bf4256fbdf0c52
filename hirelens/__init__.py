"""Job-posting analytics on Apache Spark: extraction, cleaning, demand and salary reports."""

__version__ = "0.2.0"
