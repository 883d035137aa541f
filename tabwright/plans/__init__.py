"""Ready-made analyses, each a lazy plan over the project's tables.

Every public ``*_query(spark, root)`` function reads its tables from the
folder ``root`` and returns a DataFrame; the underlying ``build_*``
functions take DataFrames so they compose and test on small inputs.
"""
