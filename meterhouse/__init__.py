"""A Spark warehouse for taxi meter records and fleet operations."""

__version__ = "0.2.0"
