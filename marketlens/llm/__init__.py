"""Operators that prepare large text corpora for training language models.

Each module holds one operator with a general interface over DataFrames and the job that
applies it to a folder of tables. Functions that run on executors import this package
there, so ship it with the session (``--py-files``) where it is not installed.
"""
