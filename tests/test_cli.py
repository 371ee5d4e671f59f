"""The command line lists jobs, runs one into Parquet, and builds a warehouse."""

from __future__ import annotations

import tempfile

from tripyard.__main__ import main
from tripyard.jobs import JOBS
from tripyard.plans.warehouse import Warehouse


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    assert set(capsys.readouterr().out.split()) == set(JOBS)


def test_build_then_resume_finds_nothing(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert main(["build", "--data", sf0001, "--root", f"{root}/wh", "--database", "cli_wh"]) == 0
    loaded = spark.table("cli_wh.load_ledger").count()
    assert loaded > 0
    assert main(["build", "--data", sf0001, "--root", f"{root}/wh", "--database", "cli_wh"]) == 0
    assert spark.table("cli_wh.load_ledger").count() == loaded


def test_stream_once_ingests_landed_files(spark, sf0001):
    import os

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    table = pq.read_table(f"{sf0001}/fhvhv_feed.parquet")
    name = sorted(set(table.column("source_file").to_pylist()))[0]
    part = table.filter(pc.equal(table.column("source_file"), name)).drop_columns(["source_file"])
    pq.write_table(part, os.path.join(landing, name))
    command = ["stream", "--landing", landing, "--data", sf0001, "--root", f"{root}/out", "--database", "streamed_wh", "--once"]
    assert main(command) == 0
    wh = Warehouse(spark, f"{root}/out", "streamed_wh")
    assert wh.table("fhv_trips").count() + wh.table("fhv_trips_quarantine").count() == part.num_rows
    assert wh.table("taxi_trips").count() == 0
