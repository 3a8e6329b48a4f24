"""Readers and writers: delimited files, stored tables, the quarantine and scratch space."""
