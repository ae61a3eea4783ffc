"""Starloom: a retail data warehouse on Spark that loads source extracts into a star schema for reporting."""

__version__ = "0.2.0"
