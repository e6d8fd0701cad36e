"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Operators select only the columns they need, so extra
columns never cause name collisions, and filters return all input columns unchanged. Null text is treated as empty.
The rest of the library does not depend on this subpackage.
"""
