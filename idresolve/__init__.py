"""Bulk identifier resolution for a catalog of browser add-ons, on Spark.

Convert lists of ids, guids, slugs or author ids into each other, list and
expand authors, keep add-ons that ship a WebExtension file, split mixed lists
by identifier kind, report misses and export the results as text. Every
operator is a function from DataFrames to DataFrames built from Spark's own
expressions, so neither the lists nor the catalog has to fit on one machine.
"""

from idresolve.sources.tables import Catalog, load_catalog, load_lines, load_lists

__all__ = ["Catalog", "load_catalog", "load_lines", "load_lists"]
