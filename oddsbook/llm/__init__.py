"""Text-corpus operators for preparing training data.

Each module holds one operator with a general interface: it takes a
DataFrame and column names, selects only what it needs (so extra or clashing
columns do not matter), and states what it does with nulls, empty texts,
ties and repeated rows.  ``queries`` applies the operators to the tables of
a data folder.  Nothing outside this subpackage imports it.
"""
