"""Operators that prepare a text corpus for language model training.

Each takes a DataFrame of documents with `doc_id` and `text`; some also use `lang` or `source`.
Every row is a separate document: duplicate rows count as copies, and `doc_id` is only a label that
may be null or non-unique. Operators that add columns overwrite columns of the same name and keep
the rest. Empty input produces empty output, and texts are never truncated.
"""
