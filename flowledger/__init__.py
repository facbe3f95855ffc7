"""Money-flow analytics for bank ledgers, built on PySpark."""

__version__ = "0.1.0"
