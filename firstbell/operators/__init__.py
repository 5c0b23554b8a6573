"""``DataFrame -> DataFrame`` transformations.

``joins``, ``ordering``, ``quantiles`` and ``rows`` are general-purpose and designed to handle data skew, where
one key accounts for a large share of a table. The other modules apply them to offerings.
"""
