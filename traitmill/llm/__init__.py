"""Operators that prepare text corpora for training language models.

Documents are rows with an integer `doc_id` and a `text` column. The rest of the library does not
depend on this package. See `README.md` in this directory for the available operators.
"""
