"""Typed scans of the stored tables, page reading, the quarantine scan and versioned tables."""
