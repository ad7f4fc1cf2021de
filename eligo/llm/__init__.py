"""Operators that prepare document collections for training language models.

Every module holds one operator and the jobs ``(spark, folder) -> DataFrame``
that apply it to a whole table of the folder.
"""
