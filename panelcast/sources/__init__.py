"""Readers for the input feeds, and readers and writers for job outputs."""
