"""Operators that prepare text collections for training language models.

Each module holds one operator and the job that applies it to the tables
``documents``, ``embeddings`` or ``pages`` of a folder.  Operators take and
return DataFrames.  Unless a docstring says otherwise:

* a null text counts as an empty text, and an empty table gives an empty
  result with the same columns;
* other columns of the input pass through, and one that has the name of a
  column which the operator adds is replaced;
* repeated rows are separate rows, also when they share an id, and ties are
  settled by the smaller id, so that reruns agree.
"""
