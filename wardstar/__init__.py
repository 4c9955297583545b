"""A clinical data warehouse on PySpark: ETL, reports, audits, streaming jobs and models."""

__version__ = "0.1.0"
