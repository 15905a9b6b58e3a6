"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. End-to-end jobs are in `kentro.llm.jobs`.
"""
