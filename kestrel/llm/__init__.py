"""Operators for building training data for language models out of document tables."""
