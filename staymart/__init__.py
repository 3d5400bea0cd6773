"""Hotel price warehouse on Spark that builds a star schema and reports from stored result pages."""

__version__ = "0.1.0"
