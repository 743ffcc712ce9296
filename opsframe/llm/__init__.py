"""Operators that prepare a text corpus for language model training.

Operators take a DataFrame of documents with an integer `doc_id` column and a `text` column. Unless noted otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Each row is a separate document, even if its ID is null or duplicated.
- Empty input produces an empty result with the normal output schema.
- Output columns overwrite input columns of the same name; all other columns pass through unchanged.
- Token IDs are stored in a binary column as little-endian unsigned 32-bit integers.
"""
