"""Readers with declared schemas, stage tables and sinks."""
