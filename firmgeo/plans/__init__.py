"""Jobs: one function per named query, each taking ``(spark, tables_dir)``.

A job reads the tables it needs from ``tables_dir`` with explicit schemas,
applies the operators with their default parameters and returns the result
DataFrame.  Jobs whose work includes storage (snapshots, caches, exports)
write under the session's shared work folder (``spark.checkpoint.dir``).
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """DuckDB SQL that states what a job returns with its default parameters.

    Keyed by job name; each text reads the tables as views named after them.
    These are independent restatements used to test the Spark jobs.
    """
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
