"""Incremental table maintenance for weekly deliveries and temperature measurements."""
