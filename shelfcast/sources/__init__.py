"""Readers and writers of the raw, Bronze, Silver, Gold and delivery tables."""
