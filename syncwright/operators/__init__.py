"""DataFrame -> DataFrame operators of the sync."""
