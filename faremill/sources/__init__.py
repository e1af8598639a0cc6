"""Readers and writers for trip files, topics, the zone lookup, stored tables and reports."""
