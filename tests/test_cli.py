"""The command line lists the jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from taxlot.__main__ import main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "parcel_tax_full_run" in names and "tax_per_acre_by_zip" in names and "pipeline" not in names


def test_job_writes_its_result(spark, data_root):
    out = tempfile.mkdtemp(prefix="taxlot-cli-", dir="/tmp") + "/by_zip"
    assert main(["job", "tax_per_acre_by_zip", "--data", f"{data_root}/sf0.001", "--save", out]) == 0
    df = spark.read.parquet(out)
    assert df.columns == ["situs_zip", "parcels", "total_tax", "total_acres", "tax_per_acre"] and df.count() > 0
