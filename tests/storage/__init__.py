"""Tests for `starloom.storage`."""
