"""Preparation of text corpora for language-model training.

Every module holds one operator as plain functions over DataFrames or
Columns; ``queries`` wires them to the corpus tables.
"""
