"""Readers and writers for input tables, stored tables, CSV files and job output."""
