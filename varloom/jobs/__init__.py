"""Batch jobs for importing, exporting and maintaining stored data."""
