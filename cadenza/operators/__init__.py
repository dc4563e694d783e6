"""Catalog operators: each takes DataFrames (or a ``Catalog``) and returns DataFrames."""
