"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Operators read only their documented
columns, so other columns may have any name, and filters return the retained documents unchanged.
Unless stated otherwise, a word is a run of characters other than ASCII whitespace, null text is treated as
empty, texts are never truncated, and an empty input produces an empty result.

Nothing else in the library depends on this package.
"""
