"""Operators that prepare text for training language models.

Each operator is a module of its own and takes a documents table with an id
and a text column (their names are arguments).  It reads only the columns it
names, so further columns of any name pass by unread, and it treats a null text
as an empty one unless its docstring says otherwise.
"""
