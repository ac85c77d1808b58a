"""Operators that prepare a text corpus for language-model training.

Each module holds one operator; ``jobs`` applies them to the tables of a
folder.  Nothing outside this package imports it.
"""
