"""Readers and writers for tables, CSV exports, upserted tables and fitted objects."""
