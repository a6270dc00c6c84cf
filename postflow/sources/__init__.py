"""Readers, catalog tables and sinks."""
