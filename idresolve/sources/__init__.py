"""Reading the catalog, the submitted lists and identifier text files."""
