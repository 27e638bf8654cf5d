"""Reusable DataFrame transformations.

Data may be heavily skewed by sender, text, link or hour. Operators therefore aggregate before
shuffling, apply window functions only to partitions of bounded size, and join on skewed keys with
``joins.lookup_join``.
"""
