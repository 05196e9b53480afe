"""Text corpus preparation for language-model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with at least ``doc_id`` (an integer) and ``text``. Unless
documented otherwise, they all handle edge cases in the same way:

- Null text is treated as empty, and texts of any length are processed without truncation.
- Each input row produces one output row, including duplicate rows and rows with a null id.
- Empty input produces an empty DataFrame with the usual schema.
- Extra columns are ignored regardless of their names. Filters pass them through unchanged.
"""
