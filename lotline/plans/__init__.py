"""Warehouse models as DataFrame plans, and the jobs that materialise and refresh them."""
