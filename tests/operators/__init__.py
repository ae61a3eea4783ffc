"""Tests for `starloom.operators`."""
