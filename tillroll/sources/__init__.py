"""Readers and writers for input tables, CSV exports, document folders and stored tables."""
