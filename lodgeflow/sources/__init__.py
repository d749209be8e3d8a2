"""Readers of landed and stored tables, XML reply parsing, and table writers."""
