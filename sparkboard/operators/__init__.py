"""Filters, measures, browsing and profiling operators over a Dataset."""
