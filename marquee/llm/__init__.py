"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents or web pages. ``queries`` applies
the operators to whole tables with production parameters.
"""
