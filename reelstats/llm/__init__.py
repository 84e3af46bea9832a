"""Operators that prepare text and vectors for training language models.

Each module holds one operator as DataFrame-to-DataFrame functions;
``queries`` applies them to the stored tables.
"""
