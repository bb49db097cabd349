"""Readers and writers for the raw tables and the tables the pipeline writes."""
