"""Readers and writers for input tables, CSV directories, the JSON feed and job outputs."""
