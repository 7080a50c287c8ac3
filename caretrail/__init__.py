"""A longitudinal healthcare data mart and its analyses, built on Apache Spark."""

__version__ = "0.2.0"
