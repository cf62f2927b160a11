"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators read the ``doc_id`` and ``text`` columns and ignore all
others, regardless of name. Null text is treated as an empty string, duplicate rows and rows with
a null ID are processed normally, and empty input produces empty output.
"""
