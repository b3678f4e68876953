"""Warehouse models, from raw extracts to facts, implemented as DataFrame transformations.

The catalog stores views as SQL text, so models that are published as views are written in SQL, and their
DataFrame functions run the same query.
"""
