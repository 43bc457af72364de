"""Wide rows are filtered by key where they are read."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from catalogprep.operators import store as st


def shuffled_columns(df) -> str:
    """The columns that go through an exchange other than a broadcast."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return "\n".join(re.findall(r"^\(\d+\) Exchange\nInput.*$", text.getvalue(), re.M))


def test_many_names_match_exactly_without_shuffling_contents(spark, tmp_path):
    names = spark.range(30_000).select(F.concat(F.col("id").cast("string"), F.lit(".jpg")).alias("file_name"), "id")
    names.select(F.lit("furniture").alias("folder"), "file_name", F.length("file_name").cast("long").alias("n_bytes"),
                 F.encode("file_name", "UTF-8").alias("content")).write.parquet(f"{tmp_path}/files")
    files = spark.read.parquet(f"{tmp_path}/files")
    manifest = names.where("id % 3 = 0").unionByName(names.where("id % 6 = 0")).union(
        spark.createDataFrame([("missing.jpg", 1), (None, 2)], "file_name string, id long"))
    for max_rows in (1_500, 200_000):
        found = st.manifest_files(files, "furniture", manifest, max_rows=max_rows)
        assert "content" not in shuffled_columns(found)
        got = [r.file_name for r in found.where("content = encode(file_name, 'UTF-8')").collect()]
        assert sorted(got) == sorted(f"{i}.jpg" for i in range(0, 30_000, 3))
