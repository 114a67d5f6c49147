"""Ready-made reports over a folder of tables.

Each report is a function ``(spark, tables_dir) -> DataFrame`` that reads
the named Parquet tables under ``tables_dir`` and returns a lazy result.
Where a report's result can be stated in SQL, the module beside it holds
that SQL (DuckDB dialect, tables as views under their names) as a
constant, which the tests compare against.
"""

import datetime as dt

# The refresh time the reports use: the end of the stored reading history
# (the next scheduled poll after it).
REPORT_AS_OF = dt.datetime(2026, 3, 16, 0, 0, 0)
REPORT_AS_OF_SQL = "TIMESTAMP '2026-03-16 00:00:00'"
