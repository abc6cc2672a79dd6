"""Readers and writers for input tables, CSV files, bundles of named tables and incremental tables."""
