"""Tests for `starloom.marts`."""
