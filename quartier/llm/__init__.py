"""Preparation of text corpora for language-model training.

Each module holds one operation over a table of texts (or web pages, or
chat turns): finding near copies, benchmark passages, repeated passages,
personal data, unusual or toxic documents, mixing sources, and writing
archives, chat prompts and token files. ``jobs`` binds them to a folder of
tables.
"""
