"""Whole-file validation of landed polls, and loading them twice.  The files are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from dockpulse.sources.feed import parse_payloads, validate_payloads

ARRAY, LINES = "application/json", "application/x-ndjson"
ONE, TWO = '{"id": "BikePoints_1"}', '{"id": "BikePoints_2"}'

FILES = [
    (ARRAY, f"[{ONE},{TWO}]", None, 2),
    (ARRAY, f" [{ONE}]\r\n", None, 1),
    (ARRAY, "[]", None, 0),
    (ARRAY, '[{"id": "BikePoints_1", "id": "BikePoints_2"}]', None, 1),
    (ARRAY, f"[{ONE}][{TWO}]", "unparseable", None),
    (ARRAY, f"[{ONE}],[{TWO}]", "unparseable", None),
    (ARRAY, f"[{ONE}] and more", "unparseable", None),
    (ARRAY, f"[{ONE}", "unparseable", None),
    (ARRAY, f'[{ONE}],"end"] junk', "unparseable", None),
    (ARRAY, "", "unparseable", None),
    (ARRAY, ONE, "bad_shape", None),
    (ARRAY, "[1]", "bad_shape", None),
    (LINES, f"{ONE}\r\n{TWO}\r\n", None, 2),
    (LINES, f"{ONE}\n\n{TWO}", None, 2),
    (LINES, f"{ONE} {TWO}", "unparseable", None),
    (LINES, f"{ONE}\n[{TWO}]", "bad_shape", None),
]


@pytest.fixture(scope="module")
def payloads(spark):
    at = dt.datetime(2026, 3, 16)
    return spark.createDataFrame(
        [(f"file-{i:02}", at, at, kind, body) for i, (kind, body, _, _) in enumerate(FILES)],
        "file_name string, fetched_at timestamp_ntz, landed_at timestamp_ntz, content_type string, body string")


def test_a_file_is_valid_if_its_whole_body_parses(payloads):
    found = [(r.reason, r.stations) for r in validate_payloads(payloads).orderBy("file_name").collect()]
    assert found == [(reason, stations) for _, _, reason, stations in FILES]


def test_every_station_of_a_valid_file_is_read(payloads):
    assert parse_payloads(payloads).count() == sum(stations or 0 for *_, stations in FILES)
