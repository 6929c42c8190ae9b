"""Text and vector preparation for language-model training sets, as Spark jobs.

Each module holds one operator with its own general interface; ``queries`` applies
them to the landed tables of a data folder. Nothing outside this package imports it.
"""
