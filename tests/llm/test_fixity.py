"""Test WARC I/O and replica fixity audits. All records and corruptions are synthetic."""

import gzip
import hashlib
import re

import pytest

from payatlas.literals import create_literal_df
from payatlas.llm import fixity
from payatlas.llm.warc import read_warc, write_warc
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import collect_sorted_tuples

RECORD_SIZE = 128


def record(number):
    header = (
        b"WARC/1.0\r\nWARC-Record-ID: <urn:test:%03d>\r\nContent-Length: 60\r\n\r\n"
        % number
    )
    return header + hashlib.shake_128(header).digest(60) + b"\r\n\r\n"


ARCHIVE = b"".join(map(record, range(100)))


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


@pytest.fixture
def forest_of(spark, tmp_path):
    def build_replica_forest(**replicas):
        for name, files in replicas.items():
            for relative_path, content in files.items():
                path = tmp_path / "web archive" / name / relative_path
                path.parent.mkdir(parents=True, exist_ok=True)
                path.write_bytes(content)
        replica_dfs = {
            name: read_warc(spark, f"{tmp_path}/web archive/{name}")
            for name in replicas
        }
        return fixity.build_forest(replica_dfs, range_bytes=4 * RECORD_SIZE, fan_out=5)

    return build_replica_forest


def findings(forest):
    return collect_sorted_tuples(
        fixity.audit_replicas(forest).select("replica", "file", "offset", "finding")
    )


def test_written_records_have_correct_content_lengths_and_leaf_offsets(spark, tmp_path):
    bodies = [*EDGE_CASE_TEXTS, "a\r\n\r\nb", "long " * 200_000, "One"]
    rows = [(None, "http://a.test/\r\nX: y" if body else None, body) for body in bodies]
    pages_df = create_literal_df(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(1)
    write_warc(
        with_conflicting_columns(pages_df, "value"),
        str(tmp_path / "out"),
        "2024-01-01T00:00:00Z",
    )

    (part_file,) = (tmp_path / "out").glob("part-*")
    content = part_file.read_bytes()
    offset = 0
    blocks = []
    record_spans = []
    while offset < len(content):
        start = content.index(b"\r\n\r\n", offset) + 4
        assert content[offset:start].count(b"\r\n") == 8
        end = start + int(
            re.search(rb"Content-Length: (\d+)", content[offset:start])[1]
        )
        blocks.append(content[start:end].decode())
        record_spans.append((offset, end + 4 - offset))
        offset = end + 4
    assert blocks == [body or "" for body in bodies]
    forest = fixity.build_forest({"only": read_warc(spark, str(tmp_path / "out"))})
    assert (
        collect_sorted_tuples(forest.levels[0].select("node", "length")) == record_spans
    )


def test_locates_bit_flip_by_traversing_one_branch(forest_of, monkeypatch, settings):
    settings("spark.sql.files.maxPartitionBytes", 5 * RECORD_SIZE * 8 + 3)
    intact = {"1/a.warc": ARCHIVE, "2/a.warc": ARCHIVE[: 9 * RECORD_SIZE]}
    corrupted = intact | {"1/a.warc": flip_bit(ARCHIVE, 57 * RECORD_SIZE + 99)}
    forest = forest_of(x=intact, y=intact, z=corrupted)
    root_counts_df = forest.roots.groupBy("file", "root").count()
    assert collect_sorted_tuples(root_counts_df.drop("root")) == [
        ("1/a.warc", 1),
        ("1/a.warc", 2),
        ("2/a.warc", 3),
    ]

    compared_counts = []
    original_compare = fixity._departures
    monkeypatch.setattr(
        fixity,
        "_departures",
        lambda *args: compared_counts.append(args[0].count())
        or original_compare(*args),
    )
    expected = (
        "z",
        "1/a.warc",
        57 * RECORD_SIZE,
        RECORD_SIZE,
        "<urn:test:057>",
        "altered",
        "x",
    )
    assert collect_sorted_tuples(fixity.audit_replicas(forest)) == [expected]
    assert compared_counts == [3 * 4]


def test_reports_missing_unexpected_moved_and_altered_records(forest_of, as_if_large):
    three_records = ARCHIVE[: 3 * RECORD_SIZE]
    corrupted = {
        "cut": three_records[:-RECORD_SIZE],
        "gap": three_records[RECORD_SIZE:],
        "grown": three_records + record(2),
        "marker": three_records + b"WARC/1.",
        "head": flip_bit(three_records, 0),
        "empty": b"",
    }
    intact = dict.fromkeys(corrupted, three_records) | {
        "empty": record(0),
        "lost": record(0),
    }
    assert [
        row[1:] for row in findings(forest_of(x=intact, y=intact, z=corrupted))
    ] == [
        ("cut", 2 * RECORD_SIZE, "missing"),
        ("empty", 0, "missing"),
        ("gap", 0, "missing"),
        ("gap", RECORD_SIZE, "moved"),
        ("gap", 2 * RECORD_SIZE, "moved"),
        ("grown", 3 * RECORD_SIZE, "unexpected"),
        ("head", 0, "altered"),
        ("lost", 0, "missing"),
        ("marker", 2 * RECORD_SIZE, "altered"),
    ]


def test_mismatch_between_two_compressed_replicas_is_disputed(forest_of):
    members = [gzip.compress(record(number)) for number in range(3)]
    corrupted = [members[0], gzip.compress(flip_bit(record(1), 99)), members[2]]
    forest = forest_of(
        x={"a.warc.gz": b"".join(members)}, y={"a.warc.gz": b"".join(corrupted)}
    )
    assert findings(forest) == [
        (name, "a.warc.gz", RECORD_SIZE, "disputed") for name in "xy"
    ]


def test_reports_truncated_gzip_stream_without_raising(forest_of):
    intact = {"a.warc.gz": gzip.compress(ARCHIVE)}
    actual = findings(
        forest_of(x=intact, y=intact, z={"a.warc.gz": intact["a.warc.gz"][:-500]})
    )
    assert {row[0] for row in actual} == {"z"}
    assert ("z", "a.warc.gz", 99 * RECORD_SIZE, "missing") in actual


def test_intact_and_empty_archives_have_no_findings(forest_of):
    assert findings(forest_of(x={"a": ARCHIVE * 2}, y={"a": ARCHIVE * 2})) == []
    assert findings(forest_of(v={"a": b""}, w={"a": b""})) == []
