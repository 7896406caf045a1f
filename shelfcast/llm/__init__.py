"""Text corpus preprocessing for language-model training: cleaning, deduplication and tokenization.

Operators take *documents*: any DataFrame with an integer ``doc_id`` and a ``text`` column. They
select only the columns they need, so extra columns never cause name collisions. Null texts are
treated as empty, texts are never truncated, and empty input produces empty output. Rows with a null
or duplicate ``doc_id`` are processed like any other row.
"""
