"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents or web pages;
``corpus_jobs`` applies them to the tables of a folder.
"""
