"""Training-data operators: deduplication, filtering, extraction, tokenising, mixing, sharding.

Every module holds one operator with its own interface. ``jobs`` applies them to the tables of a
folder. Nothing outside this package imports it.
"""
