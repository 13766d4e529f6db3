"""Readers and writers: raw tables, CSV deliveries and the layer table store."""
