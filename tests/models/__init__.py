"""Tests for `starloom.models`."""
