"""Utilities shared by several operators."""
