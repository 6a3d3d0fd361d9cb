"""Profile, clean, prepare, test and segment large tables with Spark."""

__version__ = "0.1.0"
