"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames, keeps the columns it is given and
replaces a column that has the name of one it adds.
"""
