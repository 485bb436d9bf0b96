"""Stateful plans: the versioned table's writes, the keyed serving table, ingest runs."""
