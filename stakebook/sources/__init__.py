"""Data sources: batch and streaming readers for the input tables, and the raw CSV files they come from."""
