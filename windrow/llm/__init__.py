"""Prepare a text corpus for language model training: filter, deduplicate, mix and tokenize.

Document operators take a DataFrame with ``doc_id`` and ``text``. Other columns pass through
unless documented otherwise, and output columns overwrite input columns with the same name.
"""
