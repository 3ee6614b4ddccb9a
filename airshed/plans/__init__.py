"""Composed end-to-end plans built from the operators."""
