"""Operators that turn a crawled text corpus into language-model training data.

Each module holds one operator on DataFrames; ``queries`` applies them to the
``documents`` table of a data folder.
"""
