"""Operators that prepare a text corpus for language model training.

Most take a DataFrame of documents with ``doc_id`` and ``text``, and return it with added columns.
Unless an operator documents otherwise:

- Null text is treated as empty, and text is never truncated.
- Null ids sort last. Ids need not be unique.
- Duplicate rows are preserved.
- Empty input produces an empty result with the usual schema.
- Other columns pass through, except that an output column overwrites one of the same name.
"""
