"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Unless its docstring says otherwise, it handles edge cases as follows:

- Null text is treated as an empty string. Text is never truncated.
- IDs may be null or duplicated. Each row is treated as a separate document.
- An empty DataFrame produces an empty result with the usual schema.
- Extra columns may have any name. Reports ignore them, and filters pass them through unchanged.

Intermediate results are written to shared scratch storage, so they survive executor loss.
"""
