"""Corpus preparation for language-model training: filtering, deduplication and tokenisation.

Operators take a DataFrame of documents with a long ``doc_id`` and a string ``text``. Null text is
treated as empty, and other input columns never collide with an operator's internal columns. Ids
should be unique, but null and duplicate ids are also handled, as documented by each operator.
"""
