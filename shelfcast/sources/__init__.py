"""Readers and writers for input tables, the forecast CSV and tables upserted by key."""
