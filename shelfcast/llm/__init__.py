"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries.py`` applies them to the tables of a corpus folder.
"""
