"""Jobs that turn a raw text corpus into language-model training data.

Each module holds one operator, which takes and returns DataFrames, and a ``*_job`` form
over a folder of tables. They use the rest of the library; nothing in it uses them.
"""
