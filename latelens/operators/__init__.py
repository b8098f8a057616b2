"""Reusable distributed operators that Spark does not ship as one call."""
