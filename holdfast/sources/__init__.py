"""Readers and writers for tables, CSV files, landing directories and scratch storage."""
