"""Readers and writers: source tables, raw files, landed lines, table sinks."""
