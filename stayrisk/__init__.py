"""Cohort analytics and 30-day readmission risk models for hospital stays, on Apache Spark."""

__version__ = "0.1.0"
