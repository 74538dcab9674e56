"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this subpackage. :mod:`addonkeys.llm.jobs` applies each
operator to the tables of a data folder.
"""
