"""Spark jobs that turn scraped product catalogs and crawls into clean, labelled image datasets.

The package is organised the way a Spark job is built:

* ``functions``  - Column expressions (hashes, path tokens, URL checks, box rounding, image sniffing).
* ``sources``    - readers and writers for the inputs and outputs (tables, JSON documents, CSV, text, image folders).
* ``operators``  - DataFrame-in, DataFrame-out building blocks (leaf flags, duplicate splits, conflicts, ...).
* ``plans``      - end-to-end jobs composed from operators; each has a ``(spark, data_dir)`` entry point.
* ``streaming``  - the same jobs as Structured Streaming queries with checkpointed, exactly-once sinks.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
