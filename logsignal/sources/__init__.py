"""Readers and parsers for the raw inputs, and writers for saved artefacts."""
