"""Batch jobs that write the CSV report, stored tables, exports and quarantined records."""
