"""Shared operator utilities: column expressions, array helpers for tasks, and shared file access."""
