"""Jobs that prepare text for training language models.

Each module holds one operator with its own interface; :mod:`gleaner.llm.queries` applies
them to a folder of corpus tables. Nothing else in the package imports this subpackage.
"""
