"""Typed scans of the marketplace tables and the sinks that write them back."""
