"""Shared business definitions for orders, customers, sales and landed files."""

from datetime import date

# The last date covered by the source tables, used as the default as-of date for all queries.
BUSINESS_DATE = date(2026, 3, 10)

# Placeholder for a missing name where the row must be retained.
UNKNOWN = "Unknown"
