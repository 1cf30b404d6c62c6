"""Jobs that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrame to DataFrame, plus a job that
takes ``(spark, tables_dir)`` and runs the operator over a whole table.
"""
