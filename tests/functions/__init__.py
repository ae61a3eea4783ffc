"""Tests for `starloom.functions`."""
