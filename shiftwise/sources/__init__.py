"""Schemas, typed scans and sinks."""
