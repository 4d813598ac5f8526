"""Readers and writers for tables, CSV files, reports and versioned folders on any Hadoop file system."""
