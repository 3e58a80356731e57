"""Operators that prepare text for training language models.

They take a DataFrame with ``doc_id`` (an integer) and ``text``. Unless documented otherwise, null
text is treated as empty, text is never truncated, empty input produces empty output, and an output
column replaces any input column of the same name.
"""
