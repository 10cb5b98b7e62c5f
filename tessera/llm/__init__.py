"""Preparation of text corpora for training language models.

Each module holds one operator (``DataFrame -> DataFrame``) and the job that applies
it to a folder of input tables. Nothing else in the library imports this subpackage.
"""
