"""Readers for landed files, catalog tables and message streams."""
