"""Prepare a text corpus for training language models.

The operators take a DataFrame of documents with a 64-bit ``doc_id`` and a ``text`` column. Unless
an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Each row gets its own result, including duplicates and rows with a null id. Operators that relate
  documents to each other by id first apply ``frames.deduplicate_by_id``.
- An empty input produces an empty result with the usual schema.
- Other columns never affect a result. Columns added by an operator overwrite input columns of the
  same name.
"""
