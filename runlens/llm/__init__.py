"""Preparing text corpora for training language models.

Each module is one operator that takes and returns DataFrames.  ``queries``
applies them to the tables of a data folder.
"""
