"""Operators that prepare text collections for language-model training.

Each module holds one operator with a general interface, and the report that applies it to the
`documents` or `pages` table of a folder.
"""
