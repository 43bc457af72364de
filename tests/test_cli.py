"""The command line lists jobs and runs one into a Parquet folder."""

from __future__ import annotations

from catalogprep.__main__ import JOBS, main
from catalogprep.plans import original_files
from conftest import spark_rows
from imagegen import png


def test_list(capsys):
    assert main(["--list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == sorted(JOBS)


def test_training_set_from_files_on_disk(spark, sf_small, tmp_path):
    for row in spark.read.parquet(f"{sf_small}/source_files.parquet").where("kind <> 'crawl'").collect():
        (tmp_path / row.file_name).write_bytes(row.content)
    taxonomy, = tmp_path.glob("*.json")
    assert main(["build_training_set", "--taxonomy", str(taxonomy), "--files", f"{tmp_path}/*.csv", "--out", f"{tmp_path}/out"]) == 0
    want = original_files.training_set_from_files(spark, sf_small)
    assert spark_rows(spark.read.parquet(f"{tmp_path}/out/split/side=train").select(*want.columns)) == spark_rows(want)


def test_crawl_files_with_an_injected_transport(spark, tmp_path):
    """One made-up product with two boxes, whose image is fetched into a new folder."""
    box = '{""category"": ""dress"", ""bounding_box"": {""x"": 1, ""y"": 2, ""width"": 3, ""height"": 4}}'
    (tmp_path / "crawl.csv").write_text('category,data.url,images\ndress,http://s.test/1,'
                                        f'"[{{""uri"": ""http://i.test/1.jpg"", ""detections"":\n[{box}, {box}]}}]"\n')
    body = png(120, 110, "rgb")
    paths = original_files.detect_from_paths(spark, f"{tmp_path}/crawl.csv", f"{tmp_path}/images", f"{tmp_path}/out",
                                             transport=lambda url: (200, body), max_workers=2)
    assert spark.read.parquet(paths["detection_set"]).count() == 2
    stored, = (tmp_path / "images").glob("*.jpg")
    assert stored.read_bytes() == body
