"""Readers and writers: text, manifests, CSV, JSON, Parquet and packed series."""
