"""Fixity tests using synthetic WARC archives and simulated corruption."""

import gzip
import io
import random
from datetime import datetime
from itertools import accumulate

import pytest

from fleetpanel.llm import fixity, warc
from fleetpanel.llm.fixity import MerkleForest, audit_replicas
from tests.llm.corpus import prose

DATE = datetime(2024, 5, 1)
PAGE_SCHEMA = "url string, html string"


def make_warc_records(name, n_records=40):
    rng = random.Random(name)
    pages = (
        (f"http://{name}.test/{i}", prose(rng, 60).encode()) for i in range(n_records)
    )
    return [warc.build_resource_record(url, block, DATE, name) for url, block in pages]


def write_replicas(root, replicas):
    for replica, contents in replicas.items():
        (root / replica / "crawl 1").mkdir(parents=True)
        for name, records in contents.items():
            (root / replica / "crawl 1" / f"{name}.warc").write_bytes(b"".join(records))
    return {replica: str(root / replica) for replica in replicas}


@pytest.mark.parametrize("store", [bytes, gzip.compress])
def test_corruption_does_not_affect_adjacent_records(store):
    encoded = [store(record) for record in make_warc_records("a", 3)]
    original = list(warc.scan_records(io.BytesIO(b"".join(encoded))))
    assert [(r.length, r.intact) for r in original] == [
        (len(record), True) for record in encoded
    ]
    for offset in range(0, len(encoded[1]), 3):
        corrupted = bytearray(encoded[1])
        corrupted[offset] ^= 0x10
        first, middle, last = warc.scan_records(
            io.BytesIO(encoded[0] + corrupted + encoded[2])
        )
        assert (first, last) == (original[0], original[2])
        # Only changes to the gzip header's MTIME, XFL and OS fields may go undetected.
        assert middle != original[1] or store is gzip.compress and 4 <= offset < 10


def test_archive_round_trip_preserves_pages(spark, tmp_path):
    rng = random.Random(0)
    pages = [(f"http://a.test/{i}", prose(rng, 200)) for i in range(50)] * 2
    pages += [
        ("http://a.test/long", prose(rng, 200_000)),
        ("", make_warc_records("inner")[0].decode()),
    ]
    pages_df = spark.createDataFrame(
        [*pages, (None, None), ("http://a.test/x y\r\n", "")], PAGE_SCHEMA
    )
    archive_dir = str(tmp_path / "an archive")
    assert (
        warc.write_archive(
            pages_df.selectExpr("*", "1 AS file"), archive_dir, DATE, 5000
        )
        == 104
    )
    actual = warc.read_records(spark, archive_dir).collect()
    expected = [*pages, ("about:blank", ""), ("http://a.test/x%20y%0D%0A", "")]
    assert sorted((row.url, row.block.decode()) for row in actual) == sorted(expected)
    assert (
        len({row.record_id for row in actual}) == 104
        and len({row.file for row in actual}) > 8
    )
    with pytest.raises(FileExistsError):
        warc.write_archive(pages_df, archive_dir, DATE)


def test_audit_locates_each_problem_type_and_its_repair_source(spark, tmp_path):
    original = {
        name: make_warc_records(name) for name in ("flip", "edit", "cut", "gap", "fine")
    }
    original |= {"lost": make_warc_records("lost", 1) * 2, "rotten": [b"no record"]}
    altered_record = original["edit"][5].replace(b"2024-05-01", b"2024-05-02")
    corrupted_a = {
        "flip": [
            *original["flip"][:7],
            original["flip"][7][:-9] + b"#####\r\n\r\n",
            *original["flip"][8:],
        ],
        "edit": [*original["edit"][:5], altered_record, *original["edit"][6:]],
    }
    corrupted_b = {
        "cut": [*original["cut"][:38], original["cut"][38][:100]],
        "gap": [*original["gap"][:39], b"stray", original["gap"][39]],
        "lost": [],
    }
    replicas = write_replicas(
        tmp_path,
        {"a": original | corrupted_a, "b": original | corrupted_b, "c": original},
    )
    offsets = {
        name: [0, *accumulate(map(len, records))] for name, records in original.items()
    }
    findings = audit_replicas(spark, replicas, range_bytes=2000).collect()
    assert {
        (r.replica, r.file[8:-5], r.offset, r.problem, r.good_replica) for r in findings
    } == {
        ("a", "flip", offsets["flip"][7], "corrupt", "b"),
        ("a", "edit", offsets["edit"][5], "altered", "b"),
        ("b", "cut", offsets["cut"][38], "corrupt", "a"),
        ("b", "cut", offsets["cut"][39], "missing", "a"),
        ("b", "gap", offsets["gap"][39], "corrupt", None),
        ("b", "gap", offsets["gap"][39] + 5, "moved", "a"),
        ("b", "lost", 0, "missing", "a"),
        ("b", "lost", offsets["lost"][1], "missing", "a"),
        *((replica, "rotten", 0, "corrupt", None) for replica in "abc"),
    }
    assert len(findings) == 11 and findings[0].file.startswith("crawl 1/")


def test_audit_matches_brute_force_on_random_corruption(spark, tmp_path):
    rng = random.Random(1)
    original = {f"f{i}": make_warc_records(f"f{i}") for i in range(6)}
    mutations = {
        "corrupt": lambda record: record[:-9] + b"#####\r\n\r\n",
        "altered": lambda record: record.replace(b"2024-05-01", b"2024-05-02"),
    }
    replicas = {
        replica: {name: [*records] for name, records in original.items()}
        for replica in "abc"
    }
    for name, records in original.items():
        for index in rng.sample(range(0, len(records), 2), rng.randint(0, 8)):
            replicas[rng.choice("abc")][name][index] = rng.choice(
                [*mutations.values()]
            )(records[index])

    expected = [
        (
            replica,
            f"crawl 1/{name}.warc",
            sum(map(len, records[:index])),
            len(record),
            problem,
        )
        for replica, contents in replicas.items()
        for name, records in contents.items()
        for index, record in enumerate(records)
        for problem, mutate in mutations.items()
        if record == mutate(original[name][index])
    ]
    findings = audit_replicas(
        spark, write_replicas(tmp_path, replicas), range_bytes=1500
    ).collect()
    assert len(expected) > 10 and sorted(row[:5] for row in findings) == sorted(
        expected
    )


def test_merkle_traversal_follows_only_mismatched_branch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fixity, "FAN_OUT_BITS", 3)
    original = {f"f{i}": make_warc_records(f"f{i}") for i in range(9)}
    corrupted = original | {"f4": [*original["f4"][:-1], original["f4"][-1].swapcase()]}
    replicas = write_replicas(tmp_path, {"a": original, "b": corrupted, "c": original})
    forest = MerkleForest.of(spark, replicas, range_bytes=2000)
    roots = {row.replica: row.sha256 for row in forest.roots().collect()}
    assert roots["a"] == roots["c"] != roots["b"]
    assert [level.count() for level in forest.descend()] == [3] * 6


@pytest.mark.parametrize("contents", [{}, {"a": make_warc_records("a")}])
def test_identical_replicas_produce_no_findings(spark, tmp_path, contents):
    assert (
        audit_replicas(
            spark, write_replicas(tmp_path, {"a": contents, "b": contents})
        ).count()
        == 0
    )
