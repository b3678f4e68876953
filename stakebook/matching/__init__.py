"""Entity resolution: matching names and ids that refer to the same fund or company."""
