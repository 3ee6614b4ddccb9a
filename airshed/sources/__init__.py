"""Readers and writers for the landed inputs and the keyed feature table."""
