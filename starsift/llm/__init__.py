"""Operators that prepare a text corpus for training language models.

Most take a DataFrame of documents with an integer ``doc_id`` and a ``text``, and return every row
with added columns, leaving filtering to the caller. Other columns pass through unchanged unless an
added column of the same name overwrites them. Empty input gives empty output.

Intermediate tables are written to the cluster's shared checkpoint directory. All randomness comes
from hashing the data, so a task retried after executor loss produces the same rows.
"""
