"""Reusable ``DataFrame -> DataFrame`` operators. They only build lazy plans."""
