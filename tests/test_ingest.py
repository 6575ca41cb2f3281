"""Loading landed files once each, also when a run stops half-way."""

from __future__ import annotations

import json
import os

import pytest

from dimlake.plans import ingest, warehouse
from dimlake.schemas import SONG_RECORD

SONG = (1, "A1", None, None, None, "The Band", 10.5, "S1", "Song", 2000)


def land(root, name, *lines):
    path = f"{root}/landing/log_data/2018/1/{name}.json"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))


def play(ts, **other):
    """A made-up log line."""
    event = {"page": "NextSong", "ts": ts, "userId": "7", "sessionId": 1, "itemInSession": 0, "level": "free"}
    return json.dumps(event | {"song": "Song", "artist": "The Band", "length": 10.5} | other)


@pytest.fixture()
def load(spark, scratch):
    catalog = spark.createDataFrame([SONG], SONG_RECORD)
    return lambda: ingest.ingest_landed_plays(spark, f"{scratch}/landing", catalog, f"{scratch}/warehouse")


def stored(spark, scratch):
    plays = ingest.read_ingested_plays(spark, f"{scratch}/warehouse").collect()
    return sorted((os.path.basename(r["src_file"]), r["line_no"], r["start_time"], r["song_id"]) for r in plays)


def test_every_file_is_loaded_once(spark, scratch, load):
    land(scratch, "a", play(1), "", play(2, song="Other"), '{"page": 1}', play(3, page="Home"))
    assert load() == 1
    assert load() == 0
    first = [("a.json", 1, 1, "S1"), ("a.json", 3, 2, None)]
    assert stored(spark, scratch) == first
    land(scratch, "b", " " + play(5) + "\r")
    assert load() == 1
    assert stored(spark, scratch) == [*first, ("b.json", 1, 5, "S1")]
    rejected = ingest.read_quarantine(spark, f"{scratch}/warehouse").collect()
    assert sorted((r["line_no"], r["value"]) for r in rejected) == [(2, ""), (4, '{"page": 1}')]


def test_a_run_stopped_before_the_ledger_is_repeated(spark, scratch, load, monkeypatch):
    land(scratch, "a", play(1))
    assert load() == 1
    land(scratch, "b", play(2))
    write = ingest._write_load

    def stop(rows, table, *rest):
        if table.endswith("loaded_files"):
            raise RuntimeError("stopped")
        write(rows, table, *rest)

    monkeypatch.setattr(ingest, "_write_load", stop)
    with pytest.raises(RuntimeError):
        load()
    # What the stopped run wrote does not count, and the next run replaces it.
    assert [r[0] for r in stored(spark, scratch)] == ["a.json"]
    monkeypatch.undo()
    land(scratch, "c", play(3))
    assert load() == 2
    assert [r[0] for r in stored(spark, scratch)] == ["a.json", "b.json", "c.json"]


def test_quarantine_reasons(spark):
    values = ["", " \t ", "{", "[1]", "{} {}", '{"sessionId": "1"}', '{"ts": 1.5}', "{}", None]
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "src_file string, line_no long, value string")
    found = {r["reason"]: r["lines"] for r in warehouse.quarantine_report(lines).collect()}
    assert found == {"empty": 2, "malformed": 3 + 1, "ill_typed": 2}
