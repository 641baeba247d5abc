"""A bronze, silver and gold lakehouse on PySpark for taxi trips, exchange rates and GDP."""

__version__ = "0.1.0"
