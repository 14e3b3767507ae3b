"""Operators that prepare a text corpus for training language models.

Unless a module documents otherwise, operators read only ``doc_id`` and ``text``, so extra columns
cannot cause name collisions. Null text is treated as empty, null or duplicate ``doc_id`` values are
passed through, texts are never truncated, and empty input produces empty output.
"""
