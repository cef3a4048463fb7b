"""Corpus preparation for language model training: deduplication, filtering, scoring and mixing.

Operators take DataFrames with `doc_id` and `text` and read no other columns unless documented.
Rows that match on both are treated as one document. Rows with the same or a null id but different
text are treated as separate documents.
"""
