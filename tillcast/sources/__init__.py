"""Warehouse readers and result writers."""
