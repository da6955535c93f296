"""Build contact graphs, text scores and keyed tables from tweet dumps with Spark."""

__version__ = "0.1.0"
