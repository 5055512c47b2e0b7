"""Readers and writers for the plant's tables, CSV logs, exported files and stored results."""
