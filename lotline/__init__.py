"""Lotline: a PySpark warehouse and analytics library for snapshots of property listings."""

__version__ = "0.1.0"
