"""Whole jobs: syncs, reports and monitors over a folder of tables."""
