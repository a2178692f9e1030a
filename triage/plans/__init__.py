"""Jobs: workflows over the operators, and one function per named query.

Every query function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a DataFrame.
"""
