"""Source data quality checks: profiling, reconciliation and detection of data the loads will drop."""
