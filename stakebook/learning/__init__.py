"""Machine learning models trained on warehouse data.

Models are fitted with joins and aggregations whose sums do not depend on row order, so the same input gives
the same result on any cluster.
"""
