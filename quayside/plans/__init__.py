"""Batch jobs that load or modify a warehouse."""
