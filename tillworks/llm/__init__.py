"""Corpus preparation for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise,
null text is treated as empty, null ids sort last, rows with the same id are separate documents,
other columns are ignored regardless of their names, and empty input produces empty output.
"""
