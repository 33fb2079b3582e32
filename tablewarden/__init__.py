"""Query, validate and maintain related tables with Spark DataFrames."""

__version__ = "0.1.0"
