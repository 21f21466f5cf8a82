"""Readers for landed files and input tables, and writers for results."""
