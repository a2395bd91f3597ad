"""Readers and writers: logs, console text, relational tables, search indexes."""
