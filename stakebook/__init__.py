"""A Spark warehouse for an investor's stakes in private funds and the companies those funds hold."""

from stakebook.models.book import Book
from stakebook.settings import Settings
from stakebook.storage.targets import Target
from stakebook.storage.warehouse import Warehouse

__all__ = ["Book", "Settings", "Target", "Warehouse"]
