"""Tests for `starloom.streaming`."""
