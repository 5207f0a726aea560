"""DataFrame-to-DataFrame transformations. None reads the system clock or modifies a table.

The data is heavily skewed: one phone, such as a clinic's desk line, can account for a third of all rows.
Operators therefore aggregate before shuffling, join with ``joins.lookup_join``, and use window functions
only over partitions of bounded size.
"""
