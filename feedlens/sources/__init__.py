"""Readers and writers for tables, raw capture files and incoming feed files."""
