"""Readers of the landed tables, control records, tag payloads and the stored report."""
