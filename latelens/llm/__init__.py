"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames and keeps its own general
interface; ``queries`` applies the operators to the tables of one folder.
Nothing else in the library imports this package.
"""
