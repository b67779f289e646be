"""Models and queries of the catalog, built from the operators."""
