"""Readers for report service data and a relational database connector."""
