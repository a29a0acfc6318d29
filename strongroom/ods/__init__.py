"""Operational data store (ODS): raw source rows, partitioned by calendar year."""
