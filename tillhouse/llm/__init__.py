"""Operators that prepare text, web pages and embeddings for training language models.

Conventions shared by all operators:

- IDs are integers, and each ID identifies one text or vector.
- Null text is treated as an empty string, and empty input produces an empty result.
- Operators that pass input columns through overwrite any whose name matches an output column
  (case-insensitive). Unrelated columns never affect the result.
"""
