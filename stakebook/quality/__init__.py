"""Data quality: declarative checks, raw extract profiling and anomaly monitors."""
