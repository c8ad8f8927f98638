"""Batch jobs that combine operators and write to an output directory."""
