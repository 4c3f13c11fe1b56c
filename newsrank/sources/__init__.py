"""Readers and writers: input tables, stage tables, CSV and the catalog."""
