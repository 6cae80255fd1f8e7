"""Operators that prepare a text corpus for training language models.

They take a DataFrame with ``doc_id`` and ``text`` columns. Nothing else in the library depends on
them. ``cohortlens.llm.jobs`` runs each operator on a directory of tables.

Documents are never truncated. Very long documents get no special handling, so a task needs memory
of a few dozen times the document's size.
"""
