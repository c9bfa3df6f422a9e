"""Preparation of training text: language, near copies, benchmark leaks, mixing, tokens, models.

Every operator takes and returns DataFrames. Operators read only the columns
that they name, so further columns, whatever their names, change nothing.
"""
