"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenisation.

Operators take and return DataFrames. A *document* has a `doc_id` and a `text`. A *word* is a sequence of
characters other than ASCII whitespace, and null text is treated as empty. Operators that add columns overwrite
any column of the same name and preserve the rest. `queries` applies them to the tables in a data directory.

Nothing else in the library imports this package.
"""
