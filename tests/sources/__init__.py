"""Tests for `starloom.sources`."""
