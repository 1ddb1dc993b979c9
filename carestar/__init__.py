"""carestar: a Spark-native pipeline for nested FHIR R4 bundles.

Landed JSON bundles become an append-only bronze table, one row per
record in entries, typed silver tables, a quarantine, a gold star
schema and the dashboard queries on top of it.  Every step is a
DataFrame transformation planned by Catalyst.
"""

__version__ = "0.1.0"
