"""Readers and writers for the three inputs and the reporting tables."""
