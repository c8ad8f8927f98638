"""Readers and writers for tables, snapshot files, change manifests and node text lines."""
