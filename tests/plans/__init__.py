"""Tests for `starloom.plans`."""
