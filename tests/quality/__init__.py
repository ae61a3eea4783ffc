"""Tests for `starloom.quality`."""
