"""Readers and writers: input tables, landed CSV extracts, JSON outputs."""
