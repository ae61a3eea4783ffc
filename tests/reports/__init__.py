"""Tests for `starloom.reports`."""
