"""Readers and writers for tables, text files, output directories, topics and keyed tables."""
