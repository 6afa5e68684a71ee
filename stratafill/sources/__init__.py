"""Readers and writers for tables, survey files and per-subject directories."""
