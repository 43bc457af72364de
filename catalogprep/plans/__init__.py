"""End-to-end jobs. Every public function taking ``(spark, data_dir)`` reads the named tables of ``data_dir``,
runs one job and returns its result; jobs with outputs write them below the session's checkpoint folder first.
Module-level ``*_SQL`` constants state the same results in DuckDB SQL for the tests."""
