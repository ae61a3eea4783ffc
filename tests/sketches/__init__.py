"""Tests for `starloom.sketches`."""
