"""Operators that turn a text corpus into training data for language models.

Text operators read the columns `doc_id` and `text`, and vector operators read `vec_id` and
`embedding`. Other input columns may have any name. See `README.md` in this folder for usage.
"""
