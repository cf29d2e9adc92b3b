"""Readers and writers for tables with declared schemas, CSV uploads, result files and keyed tables."""
