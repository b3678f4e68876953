"""Domain-agnostic DataFrame operators.

They are designed for skewed data, where one key may hold a third of all rows. Those in `timelines` use plain windows
and require one row per key and day, so the calendar bounds partition size. The others support groups of any size.
"""
