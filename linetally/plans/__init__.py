"""Named jobs over the landed tables.

Every job takes the Spark session and the folder holding the landed tables
(``comment_dumps``, ``squad_files``, ``champion_files``, ``tag_files`` as
Parquet) and returns a DataFrame; the ones that also write text or tables
have a companion ``write_*`` or ``load`` function.  The ``*_SQL`` constants
state the same results in DuckDB SQL over views of those tables, for tests.
"""
