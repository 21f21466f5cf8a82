"""Batch entry points. Each saves its tables under an output folder for downstream jobs to read."""
