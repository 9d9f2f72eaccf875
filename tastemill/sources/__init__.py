"""Readers and writers for typed tables, delimited text, sorted reports and updatable tables."""
