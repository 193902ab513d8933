"""Text corpus preparation for language-model training: filter, deduplicate, tokenize and pack.

Operators take DataFrames of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, they treat null text as empty, process text without truncation, treat duplicate rows as
separate documents, and return no rows for empty input. Operators that add columns overwrite those
of the same name and preserve the rest. Operators that return a new table ignore extra columns.

Nothing else in the library depends on this package.
"""
