"""Reporting, maintenance and analysis of a health-care provider registry on Apache Spark."""

__version__ = "0.1.0"
