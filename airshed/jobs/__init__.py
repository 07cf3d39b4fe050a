"""Batch jobs that take input DataFrames, write to an output directory and report counts."""
