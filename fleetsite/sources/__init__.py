"""Readers for stored tables, snapshot directories and responses from the two polled feeds."""
