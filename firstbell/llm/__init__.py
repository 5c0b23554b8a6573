"""Operators that turn crawled documents into training data for language models.

Documents are rows with a ``text`` column and, for operators that compare documents, an integer ``doc_id``. Null text
is treated as an empty string. Unless documented otherwise, an operator preserves all input rows and columns and adds
its output columns, overwriting any with the same name. Empty input produces an empty result.

``jobs`` applies the operators to the tables in a data directory. Nothing else in the library depends on this package.
"""
