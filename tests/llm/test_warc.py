"""Tests for WARC round trips and the fixity audit, using synthetic, deliberately corrupted pages."""

import gzip
import hashlib
import itertools
import re
import tracemalloc
from datetime import datetime

import pytest

from fairband.llm import fixity
from fairband.llm.warc import build_resource_record, scan_split, scan_warc, write_warc
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support.landing import collect_sorted_rows

CAPTURED_AT = datetime(2024, 6, 21)
PAGES_SCHEMA = "page_id long, url string, html string"


def record(number, text=None):
    html = (text or generate_text(60, number)).encode()
    return build_resource_record(
        number, b"http://example.org/%d" % number, html, "2024-06-21T00:00:00Z"
    )


def member(number, text=None):
    return gzip.compress(record(number, text), mtime=0)


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def replicas(base_dir, **files_by_replica):
    """Write each replica's files from lists of records and return the directory of each replica."""
    for name, files in files_by_replica.items():
        (base_dir / f"{name} copy").mkdir()
        for filename, records in files.items():
            (base_dir / f"{name} copy" / filename).write_bytes(b"".join(records))
    return {name: str(base_dir / f"{name} copy") for name in files_by_replica}


def collect_replica_faults(spark, replica_dirs):
    findings = fixity.audit_replicas(spark, replica_dirs, range_bytes=1024).collect()
    page_ids = {
        row: row.target_uri and int(row.target_uri.rpartition("/")[2])
        for row in findings
    }
    return sorted(
        (row.replica, page_ids[row], row.finding, row.repair_from) for row in findings
    )


def test_pages_round_trip_across_split_sizes_as_standard_gzip(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        record(0).decode(),
        generate_text(30_000, 0),
        *(generate_text(50, n) for n in range(30)),
    ]
    rows = [(n, f"http://example.org/{n}", text) for n, text in enumerate(texts)]
    pages_df = spark.createDataFrame(
        [*rows, rows[3], (None, None, "a"), (0, "é\r\nX: y", "b")], PAGES_SCHEMA
    )
    warc_dir = str(tmp_path / "warc")
    index_df = write_warc(
        with_conflicting_columns(pages_df, "file").coalesce(2),
        warc_dir,
        CAPTURED_AT,
        file_bytes=5000,
    )

    expected = [(url, (text or "").encode()) for _, url, text in [*rows, rows[3]]]
    expected = sorted([*expected, ("about:blank", b"a"), ("%C3%A9%0D%0AX:%20y", b"b")])
    for split_bytes in (3000, 1 << 20):
        scanned_df = scan_warc(spark, warc_dir, split_bytes=split_bytes)
        assert collect_sorted_rows(scanned_df, "target_uri", "block") == expected
    assert collect_sorted_rows(
        scanned_df, "file", "offset", "length"
    ) == collect_sorted_rows(index_df.drop("page_id"))
    assert all(
        gzip.decompress(f.read_bytes())[:5] == b"WARC/"
        for f in tmp_path.glob("warc/*.gz")
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, warc_dir, CAPTURED_AT)


@pytest.mark.parametrize(("name", "store"), [("a.warc", record), ("a.warc.gz", member)])
def test_segments_cover_corrupted_file_exactly(spark, tmp_path, name, store):
    parts = [
        b"junk",
        store(0),
        flip_bit(store(1), 1),
        store(2),
        flip_bit(store(3), 400),
    ]
    parts += [store(4), bytes(3000), store(5), store(6)[:-9]]
    warc_dir = replicas(tmp_path, only={name: parts})["only"]
    offsets = itertools.accumulate(map(len, parts), initial=0)
    digests = (hashlib.sha256(part).hexdigest() for part in parts)
    expected = list(zip(offsets, digests, itertools.cycle([False, True])))
    scanned_df = scan_warc(spark, warc_dir, split_bytes=700)
    assert collect_sorted_rows(scanned_df, "offset", "digest", "intact") == expected


@pytest.mark.parametrize(("name", "store"), [("a.warc", record), ("a.warc.gz", member)])
def test_scan_is_independent_of_split_boundary(tmp_path, name, store):
    path = tmp_path / name
    path.write_bytes(
        store(0) + b"junk" + store(1) + flip_bit(store(2), 300) + store(3) + b"junk"
    )
    size = path.stat().st_size
    full_scan = list(scan_split(str(path), 0, size, True))
    assert [segment[4] for segment in full_scan] == [True, False] * 3
    for boundary in range(1, size):
        splits = scan_split(str(path), 0, boundary, True), scan_split(
            str(path), boundary, size, True
        )
        assert list(itertools.chain(*splits)) == full_scan


@pytest.mark.parametrize(
    ("name", "store"), [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_memory_is_bounded_for_large_records_and_corrupted_segments(
    tmp_path, name, store
):
    bad_length_record = re.sub(
        rb"Content-Length: \d+", b"Content-Length: 60000000", record(0)
    )
    parts = [
        store(bad_length_record),
        store(record(1, "x" * (40 << 20))),
        bytes(40 << 20),
    ]
    parts.append(store(record(2)))
    (tmp_path / name).write_bytes(b"".join(parts))
    tracemalloc.start()
    segments = list(scan_split(str(tmp_path / name), 0, 1 << 30, False))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    digests = (hashlib.sha256(part).hexdigest() for part in parts)
    assert [segment[3:5] for segment in segments] == list(
        zip(digests, [False, True] * 2)
    )
    assert peak_bytes < 24 << 20


def test_audit_reports_each_fault_type_with_repair_source(spark, tmp_path):
    intact = [member(n) for n in range(60)]
    corrupted = [
        *intact[:7],
        flip_bit(intact[7], 300),
        *intact[8:20],
        bytes(len(intact[20])),
        *intact[21:59],
    ]
    original = [record(100, "pay 10"), record(101)]
    tampered = [record(100, "pay 99"), record(101)]
    replica_dirs = replicas(
        tmp_path,
        a={"x.warc.gz": intact, "y.warc": tampered, "z.warc": [record(200)]},
        b={"x.warc.gz": corrupted, "y.warc": original, "z.warc": [record(200)]},
        c={"x.warc.gz": intact, "y.warc": original, "z.warc": []},
    )
    assert collect_replica_faults(spark, replica_dirs) == [
        ("a", 100, "conflicting", "c"),
        ("b", 7, "damaged", "c"),
        ("b", 20, "damaged", "c"),
        ("b", 59, "missing", "c"),
        ("c", 200, "missing", "b"),
    ]


def test_tie_has_no_repair_source_and_missing_record_marks_next_as_moved(
    spark, tmp_path, tight_limits
):
    replica_dirs = replicas(
        tmp_path,
        a={
            "x.warc": [record(1, "yes")],
            "y.warc": [record(2), record(2), record(3), record(4)],
        },
        b={"x.warc": [record(1, "no!")], "y.warc": [record(2), record(2), record(4)]},
    )
    assert collect_replica_faults(spark, replica_dirs) == [
        ("a", 1, "conflicting", None),
        ("a", 4, "moved", None),
        ("b", 1, "conflicting", None),
        ("b", 3, "missing", "a"),
        ("b", 4, "moved", None),
    ]


def test_only_mismatched_merkle_branches_are_traversed(spark, tmp_path):
    members = [member(n) for n in range(40)]
    replica_dirs = replicas(
        tmp_path, a={"x.warc.gz": members}, b={"x.warc.gz": members[:-1]}
    )
    forest = fixity.build_merkle_forest(spark, replica_dirs, range_bytes=1024)
    assert forest.roots()["a"] != forest.roots()["b"]
    # Branches with matching hashes are skipped, so a leaf removed below one must not be reported.
    *upper_levels, leaves = forest.levels
    pruned = fixity.MerkleForest(
        forest.replicas, [*upper_levels, leaves.filter("replica = 'a' OR offset > 0")]
    )
    assert collect_sorted_rows(
        fixity.find_mismatched_segments(pruned), "target_uri"
    ) == [("http://example.org/39",)]


def test_identical_and_empty_replicas_have_no_faults(spark, tmp_path):
    files = {"x.warc": [record(1), b"the same junk"]}
    assert collect_replica_faults(spark, replicas(tmp_path, a=files, b=files)) == []
    empty_dir = str(tmp_path / "empty")
    assert write_warc(
        spark.createDataFrame([], PAGES_SCHEMA), empty_dir, CAPTURED_AT
    ).isEmpty()
    assert collect_replica_faults(spark, {"a": empty_dir, "b": empty_dir}) == []
