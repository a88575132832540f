"""Batch jobs that combine sources, operators and models, and write their results to a warehouse."""
