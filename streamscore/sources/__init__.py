"""Readers for extracts, message logs and warehouse tables, and their sinks."""
