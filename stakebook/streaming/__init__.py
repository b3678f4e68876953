"""Streaming jobs for the message feeds and the CSV inbox.

In this domain a message can arrive months late and must still be processed, often by retracting rows that were
already published. Watermarks cannot handle this, so each job keeps its state in stored tables and recomputes
only the funds, days or reports affected by each micro-batch.
"""
