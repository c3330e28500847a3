"""Structured Streaming jobs: continuous sync, landing and reject monitors, log masking."""
