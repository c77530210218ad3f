"""Test the archive lifecycle end to end through the CLI."""

import pytest

from talekin import cli, schemas
from tests.building import PAIRING, RULES, save, make_catalog_row, write


def test_end_to_end_from_catalog_to_recommendations(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    tags_by_title = {
        "Moth": ["POV Ann Reed", "Angst"],
        "Flame": ["POV Ann", "Angst"],
        "Stone": ["Fluff"],
    }
    works = [
        make_catalog_row(work_id, title=title, tags=tags)
        for work_id, (title, tags) in enumerate(tags_by_title.items(), 1)
    ]
    catalog_path = save(tmp_path / "catalog.parquet", schemas.CATALOG_SCHEMA, works)
    cast_args = "--cast", save(
        tmp_path / "cast.parquet", schemas.CAST_NAME_SCHEMA, RULES.cast
    )

    def run_cli(*args: str) -> str:
        cli.main(["--root", str(tmp_path / "archive"), *args])
        return capsys.readouterr().out

    with pytest.raises(SystemExit, match="nothing has been published"):
        run_cli("recommend", "1")
    weekly_output = run_cli(
        "weekly",
        "--catalog",
        catalog_path,
        "--pairing",
        PAIRING,
        "--run-time",
        "2026-03-01",
        *cast_args
    )
    assert weekly_output == "landed 3, loaded 3, embedded 3\n"
    assert run_cli("train", *cast_args) == "trained on 3 works and 8 features\n"
    assert "|Flame|1.0 " in run_cli("recommend", "1", "--top", "1")
    assert "|Flame|1.0 " in run_cli("recommend", "1", "--top", "1", "--semantic")
    assert "Angst POV_Ann" in run_cli("inspect", "1", *cast_args)
    assert "pov_ann" in run_cli("top-tags")
    with pytest.raises(SystemExit, match="work 9 is unknown"):
        run_cli("recommend", "9")
    assert run_cli("neighbours", "--semantic") == "wrote 6 rows\n"
    run_cli(
        "take-down",
        save(tmp_path / "orders.parquet", schemas.TAKEDOWN_SCHEMA, [{"work_id": 3}]),
    )
    assert run_cli("embed", *cast_args) == "embedded 2\n"
    assert (
        run_cli("neighbours", "--semantic", "--refresh")
        == "kept 0, changed 2, added 0, removed 1\n"
    )
    with pytest.raises(SystemExit, match="switch its encoder first"):
        run_cli("embed", "--sentence-model", "another")
    assert run_cli("switch-encoder", *cast_args) == "embedded 2\n"
    run_cli("drop-unused-tags")
    erase_output = run_cli(
        "erase",
        save(tmp_path / "more.parquet", schemas.TAKEDOWN_SCHEMA, [{"work_id": 2}]),
    )
    assert erase_output == "removed 1 raw_rows, 1 works, 0 tags, 2 links, 1 points\n"
    run_cli("publish")
    assert "|embedded|" in run_cli("fetch", "1") and "|unknown|" in run_cli(
        "fetch", "2"
    )
    assert "/raw/writes\n" in run_cli("compact")


def test_rebuilds_tables_from_raw_records_in_bucket(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    (tmp_path / "bucket" / "works").mkdir(parents=True)
    for record in (write(1, tags="Angst"), write(2), write(3, kudos="not a number")):
        (tmp_path / "bucket" / record["object_key"]).write_text(record["body"])
    root_args = "--root", str(tmp_path / "archive")
    cli.main([*root_args, "import-raw", str(tmp_path / "bucket")])
    with pytest.raises(SystemExit, match="already holds a raw zone"):
        cli.main([*root_args, "import-raw", str(tmp_path / "bucket")])
    cli.main([*root_args, "rebuild", "--run-time", "2026-03-01T02:00+02:00"])
    assert capsys.readouterr().out == "loaded 2\n"
