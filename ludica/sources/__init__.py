"""Readers for the catalogue's inputs: Parquet dumps, CSV exports, indicator matrices, manifests."""
