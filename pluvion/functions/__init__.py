"""Row-level Spark SQL expressions, SQL string builders and executor-side array helpers."""
