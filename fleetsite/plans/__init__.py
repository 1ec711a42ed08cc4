"""Predefined queries. Each takes ``(spark, data_dir)``, reads full tables and returns a DataFrame.

Queries that write data take an ``output`` folder, which defaults to a new one in the shared folder.
Queries expressible in SQL have a ``.sql`` file of the same name alongside them; see ``statements``.
"""
