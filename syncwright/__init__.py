"""syncwright: keep master-data tables (clients, service points, ATMs) in step
with upstream catalog snapshots, as Spark DataFrame jobs.

Layers:

* ``functions``  column expressions (lenient integers, match keys, masking).
* ``sources``    reading landed feeds, raw catalog responses and target tables.
* ``operators``  DataFrame -> DataFrame steps (projection, lookups, folding,
                 numbering, matching, upserts, reports).
* ``plans``      whole jobs over a table folder: syncs, reports, monitors.
* ``sinks``      versioned all-or-nothing table writes.
* ``streaming``  Structured Streaming versions of the sync and the monitors.
"""

__version__ = "0.1.0"
