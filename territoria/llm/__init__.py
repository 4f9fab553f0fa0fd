"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents or web pages, as a
function of DataFrames, and a small job that applies it to the tables of a
folder. Operators read only the columns they name, so further columns in their
inputs never clash with theirs.
"""
