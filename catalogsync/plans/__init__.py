"""Whole jobs composed from the operators: the migration plan and the jobs over an export folder."""
