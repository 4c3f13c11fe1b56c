"""Operators for preparing language-model training data.

Each module holds one operator on a table of documents; ``queries`` applies
them to the tables of a folder.
"""
