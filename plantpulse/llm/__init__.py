"""Operators that prepare web text for training language models.

Each module holds one operator with a general interface; ``queries`` applies
them to the standard tables of an input folder.
"""
