"""Catalog-metadata migration on Spark DataFrames.

Reads exports of a source data catalog (classification definitions, search hits, fetched
entity documents, change notifications) and the target catalog's tag and comment history,
and produces the ordered plan of tag and comment changes for the target, its SQL scripts,
the resulting state and reports of what cannot be migrated.
"""

__version__ = "0.1.0"
