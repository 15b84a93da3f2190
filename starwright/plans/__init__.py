"""Warehouse plans.

* ``dimensions``, ``facts``, ``star``: the five dimensions and the rental fact.
* ``warehouse``: the full load, its restart, fail-if-exists and JDBC exports.
* ``loads``: appends, per-day refreshes, current-state tables, folder exports, source queries.
* ``reports``, ``rentals``: reports over the star schema and over the sources.
* ``quality``: column contracts, dropped rows, repeated keys, fact reconciliation.
* ``task_graphs``: checks of task-dependency edge tables.
* ``folder_jobs``: every job as a function of a Spark session and a folder of source tables.
"""
