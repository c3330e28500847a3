"""Readers for landed feeds, raw API responses and target tables."""
