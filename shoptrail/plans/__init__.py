"""Batch jobs and reports by subject area. Each is a DataFrame function wrapped in a named query."""
