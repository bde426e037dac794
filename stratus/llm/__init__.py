"""Operators that prepare text for training language models.

Each module holds one operator as plain functions over DataFrames; ``queries``
applies them to the tables of a data folder.
"""
