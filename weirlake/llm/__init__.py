"""Operators that prepare text for training language models.

Each module contains one DataFrame operator or a shared helper. ``queries`` applies the operators
to the tables of a dataset folder. Nothing else in the library imports this package.
"""
