"""Readers for the catalog exports and writers for scripts and output tables."""
