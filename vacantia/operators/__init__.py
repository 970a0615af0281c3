"""Reusable DataFrame operators for composing jobs."""
