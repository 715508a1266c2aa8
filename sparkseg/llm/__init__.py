"""Operators for building language-model training corpora.

Every module holds one operator as a ``DataFrame -> DataFrame`` function with
its own column parameters; :mod:`sparkseg.llm.jobs` applies them to the text
tables of a dataset folder.
"""
