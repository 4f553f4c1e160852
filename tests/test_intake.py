"""Raw files, made up for the test, against what they hold."""

from __future__ import annotations

import json
import os

import pytest

from pagewise.intake.jobs import profiles_from_score_lines, run_raw_files_intake
from pagewise.operators.tenants import TenantListUnavailable
from pagewise.sources import raw

FILES = {
    "tenants/list.json": json.dumps(["t1", "t2", "t1", None]),
    "catalog/fetched_on=2024-03-01/response.json": json.dumps(
        {"result": "success", "info": None, "urls": [{"router": "r-1", "page": "p"}] * 2 + [{"router": "r"}, None, None]},
        indent=1,
    ),
    "catalog/fetched_on=2024-03-02/response.json": json.dumps({"result": "failed", "info": "upstream timeout"}),
    "traces/r-1-p-2024-03-01": "好人\t1000\t-1\n好人\t-2\nbad\t1.5\nreturn\r\t5\n\n",
    "traces/_hidden-2024-03-01": "only bad\t\n",
    "traces/empty-2024-03-01": "",
    "scores/r-1-p-2024-03-01": "好人\t1\t5\n好人\t-1\nreturn\r\t0\n\n",
    "text/bbs/posts_2024-03-01_top": "same\nsame\n\n carriage\r return  \nno line feed at the end",
    "text/_notes": "\n\n",
}


@pytest.fixture()
def folder(scratch):
    for name, text in FILES.items():
        path = os.path.join(scratch, "raw", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.write(text)
    return scratch


def test_every_file_is_accounted_for(spark, folder):
    dictionary = spark.createDataFrame([("好人", 5, None)], "word string, freq long, tag string")
    out = os.path.join(folder, "out")
    for _ in range(2):  # a rerun replaces everything
        account = run_raw_files_intake(spark, os.path.join(folder, "raw"), dictionary, out).collect()
        assert {(r["kind"], r["name"]): (r["records"], r["rejected"]) for r in account} == {
            ("tenants", "tenants"): (2, 0),
            ("catalog", "2024-03-01"): (1, 3),
            ("catalog", "2024-03-02"): (0, 0),
            ("traces", "r-1-p-2024-03-01"): (4, 1),
            ("traces", "_hidden-2024-03-01"): (0, 1),
            ("traces", "empty-2024-03-01"): (0, 0),
            ("scores", "r-1-p-2024-03-01"): (4, 0),
            ("text", "bbs/posts_2024-03-01_top"): (5, 0),
            ("text", "_notes"): (2, 0),
        }
    assert len(account) == 9
    quarantine = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert {(r["file_name"], r["line"]) for r in quarantine} == {("r-1-p-2024-03-01", "bad\t1.5"), ("_hidden-2024-03-01", "only bad\t")}
    scores = spark.read.parquet(os.path.join(out, "tables", "scores.parquet"))
    profiles = {r["tag"]: (r["cnt"], r["means"]) for r in profiles_from_score_lines(scores, dictionary).collect()}
    assert profiles == {"好人": (2, [0.0, 2.5]), "return": (1, [0.0]), "\r": (1, [0.0])}
    bytags = spark.read.option("lineSep", "\n").text(os.path.join(out, "bytags")).collect()
    assert "好人\t2\t0.000000\t2.500000" in {r["value"] for r in bytags}
    counts = spark.read.text(os.path.join(out, "counts")).collect()
    assert "2\tsame" in {r["value"] for r in counts}


def test_a_failed_tenant_list_stops_the_load(spark, folder):
    with open(os.path.join(folder, "raw", "tenants", "list.json"), "w") as file:
        file.write("failed\n")
    with pytest.raises(TenantListUnavailable):
        run_raw_files_intake(spark, os.path.join(folder, "raw"), spark.createDataFrame([], "word string, freq long"), folder)


def test_files_are_cut_at_any_byte(spark, folder, monkeypatch):
    monkeypatch.setattr(raw, "_CHUNK", 3)
    files = raw.raw_files(spark, os.path.join(folder, "raw", "text"))
    whole = sorted(map(tuple, raw.raw_lines(files).collect()))
    assert whole == sorted(
        (name.removeprefix("text/"), line)
        for name, text in FILES.items()
        if name.startswith("text/")
        for line in text.removesuffix("\n").split("\n")
    )
    for size in (1, 2, 5, 17):
        assert sorted(map(tuple, raw.raw_lines(files, range_bytes=size).collect())) == whole
