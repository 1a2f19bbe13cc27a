"""Readers, typed companions and writers for export tables and files."""
