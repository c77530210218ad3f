"""Tests for parsing, deduplicating, landing and compacting raw writes. The malformed bodies are synthetic."""

import os
import random
from dataclasses import replace
from datetime import date, timedelta
from itertools import groupby

import pytest

from talekin.operators import history, raw
from talekin.plans import landing
from talekin.plans.workspace import Workspace
from talekin.schemas import CATALOG_SCHEMA, RAW_WRITE_SCHEMA, RECORD_SCHEMA
from talekin.settings import IntakeSettings
from talekin.sources.raw_zone import RawZone, read_object_files
from tests.building import (
    NOW,
    PAIRING,
    WEEK_AGO,
    make_df,
    collect_sorted_rows,
    save,
    make_catalog_row,
    write,
)

BODIES_BY_REJECTION_REASON = {
    None: [
        '{"work_id": 1}',
        ' {"work_id": 1, "title": null, "unknown": {"a": [1, 2.5]}}\n',
        '{"work_id": 9223372036854775807, "hits": -2147483648, "publish_date": "2024-02-29"}',
        '{"work_id": 1, "title": "first", "title": "second"}',
    ],
    "bad_json": [
        None,
        "",
        "null",
        "7",
        '[{"work_id": 1}]',
        "<html></html>",
        '{"work_id": 1',
        '{"work_id": 1,}',
        "{'work_id': 1}",
        '{"work_id": 1, "other": NaN}',
        '{"work_id": 1} trailing',
        '{"work_id": 1}{"work_id": 2}',
        '{"work_id": 1},{"work_id": 2}',
        '{"work_id": 1}], "seal": 0}',
        '{"work_id": 1, "kudos": "many", "title": "cut o',
    ],
    "no_work_id": [
        "{}",
        '{"work_id": null, "kudos": "many"}',
        '{"Work_Id": 1}',
        '{"title": 5}',
    ],
    "bad_value": [
        '{"work_id": "1"}',
        '{"work_id": 1.0}',
        '{"work_id": {}}',
        '{"work_id": 9223372036854775808}',
        '{"work_id": 1, "hits": 2147483648}',
        '{"work_id": 1, "hits": ""}',
        '{"work_id": 1, "hits": 1e2}',
        '{"work_id": 1, "hits": true}',
        '{"work_id": 1, "complete": 1}',
        '{"work_id": 1, "complete": "true"}',
        '{"work_id": 1, "title": 5}',
        '{"work_id": 1, "tags": ["a"]}',
        '{"work_id": 1, "update_date": "2023-02-29"}',
        '{"work_id": 1, "update_date": "2023-2-3"}',
        '{"work_id": 1, "update_date": "2023-02-03T00:00"}',
        '{"work_id": 1, "update_date": ""}',
        '{"work_id": 1, "update_date": 2023}',
    ],
}


def test_parse_writes_assigns_rejection_reasons(spark):
    expected = {
        body: reason
        for reason, bodies in BODIES_BY_REJECTION_REASON.items()
        for body in bodies
    }
    writes_df = make_df(
        spark, RAW_WRITE_SCHEMA, [("works/1.json", NOW, body) for body in expected]
    )
    assert (
        dict(collect_sorted_rows(raw.parse_writes(writes_df), "body", "reason"))
        == expected
    )


def test_validates_keys_before_bodies_and_ignores_other_prefixes(spark):
    invalid_keys = [
        "works/.json",
        "works/1.json\n",
        "works/old/1.json",
        "works/١.json",
        f"works/{'1' * 19}.json",
    ]
    writes_df = make_df(
        spark,
        RAW_WRITE_SCHEMA,
        [(key, NOW, "{") for key in [*invalid_keys, "works/007.json", "Works/1.json"]],
    )
    reasons = dict(
        collect_sorted_rows(raw.parse_writes(writes_df), "object_key", "reason")
    )
    assert reasons == dict.fromkeys(invalid_keys, "bad_key") | {
        "works/007.json": "bad_json"
    }


def test_latest_valid_write_replaces_entire_record(spark):
    writes_df = make_df(
        spark,
        RAW_WRITE_SCHEMA,
        [
            *(
                write(1, 3, title="old", kudos=5),
                write(1, 2, title="new"),
                write(1, 1, kudos="broken"),
            ),
            *(write(2, title="a"), write(2, title="b"), write(2, title="b")),
            write(3, 7, title="exactly a week old"),
        ],
    )
    records_df = raw.get_current_records(writes_df, WEEK_AGO)
    assert collect_sorted_rows(records_df, "work_id", "title", "kudos") == [
        (1, "new", None),
        (2, "b", None),
    ]


def test_version_history_spans_multiple_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    rng = random.Random(2)
    titles = {
        1: [
            *rng.choices(["a", None], k=40),
            *["b"] * 60,
            *rng.choices("ab", [9, 1], k=60),
        ],
        2: [None] * 20,
    }
    writes = [
        write(work_id, -day, title=title, kudos=day)
        for work_id in titles
        for day, title in enumerate(titles[work_id])
    ]
    expected = []
    for work_id, work_titles in titles.items():
        changes = [
            next(run)
            for _, run in groupby(enumerate(work_titles), key=lambda item: item[1])
        ]
        boundaries = [NOW + timedelta(days=day) for day, _ in changes] + [None]
        expected += [
            (work_id, i + 1, boundaries[i], boundaries[i + 1], title)
            for i, (_, title) in enumerate(changes)
        ]
    versions_df = history.build_version_history(
        raw.valid(raw.parse_writes(make_df(spark, RAW_WRITE_SCHEMA, writes * 2)))
    )
    assert (
        collect_sorted_rows(
            versions_df, "work_id", "version", "valid_from", "valid_to", "title"
        )
        == expected
    )


def test_intake_cap_applies_after_filters_and_across_restarts(spark, tmp_path):
    works = [
        make_catalog_row(1, kudos=9, language="english"),
        make_catalog_row(2, kudos=8, relationships=None),
        make_catalog_row(3),
    ]
    catalog_df = make_df(
        spark,
        CATALOG_SCHEMA,
        works
        + [make_catalog_row(work_id, kudos=10 - work_id) for work_id in (4, 5, 6, 7)],
    )
    zone = RawZone(
        spark,
        str(tmp_path / "raw"),
        save(tmp_path / "history.parquet", RAW_WRITE_SCHEMA, [write(4), write(5, 7)]),
    )
    settings = IntakeSettings(NOW, PAIRING, cap=2)
    assert [landing.land(catalog_df, zone, settings) for _ in range(2)] == [2, 2]
    assert collect_sorted_rows(zone.lines(), "object_key") == [
        ("works/5.json",),
        ("works/6.json",),
    ]
    assert [
        landing.land(catalog_df, zone, replace(settings, run_time=NOW + timedelta(day)))
        for day in (1, 2)
    ] == [2, 0]


def test_compaction_keeps_current_records_and_is_idempotent(spark, tmp_path):
    writes = [
        write(1, 3),
        write(1, 3),
        write(1, 2),
        write(1, 0.5, extra=[1]),
        write(2, 9),
        write(2, 1, kudos="broken"),
    ]
    source = Workspace.under(
        spark,
        str(tmp_path),
        save(tmp_path / "history.parquet", RAW_WRITE_SCHEMA, writes),
    )
    first_zone = RawZone(spark, str(tmp_path / "once"))
    second_zone = RawZone(spark, str(tmp_path / "twice"))
    landing.compact(source.raw_zone, first_zone, source.quarantine)
    landing.compact(first_zone, second_zone, source.quarantine)
    compacted_rows = collect_sorted_rows(
        first_zone.lines(), "work_id", "write_date", "superseded"
    )
    assert compacted_rows == [(1, date(2026, 2, 28), 2), (2, date(2026, 2, 20), 0)]
    assert (
        collect_sorted_rows(first_zone.read())
        == collect_sorted_rows(second_zone.read())
        == [tuple(writes[i].values()) for i in (3, 4)]
    )
    assert (tmp_path / "once" / "writes" / "write_date=2026-02-20").is_dir()
    with pytest.raises(FileExistsError):
        landing.compact(source.raw_zone, first_zone, source.quarantine)
    quarantined_df = source.quarantine.latest().read("rejected_writes")
    assert collect_sorted_rows(quarantined_df, "object_key", "reason") == [
        ("works/2.json", "bad_value")
    ]


def test_imports_bucket_with_one_file_per_record_into_raw_zone(spark, tmp_path):
    bodies = {
        "works/1.json": '{\n "work_id": 1,\n "title": "é"\n}',
        "works/copy of 2.json": "{}",
        "notes.txt": "x",
    }
    (tmp_path / "a bucket" / "works").mkdir(parents=True)
    for key, body in bodies.items():
        (tmp_path / "a bucket" / key).write_text(body)
        os.utime(tmp_path / "a bucket" / key, (0, NOW.timestamp()))
    zone = RawZone(spark, str(tmp_path / "zone"))
    zone.fill(read_object_files(spark, str(tmp_path / "a bucket")))
    assert collect_sorted_rows(zone.read()) == sorted(
        (key, NOW, body) for key, body in bodies.items()
    )
    assert collect_sorted_rows(
        raw.get_current_records(zone.read()), "work_id", "title"
    ) == [(1, "é")]
