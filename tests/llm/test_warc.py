"""Web archives: exact round trips, and what is left of damaged files."""

from __future__ import annotations

import gzip
import hashlib

from rapport.llm import warc


def records(n: int) -> list[bytes]:
    bodies = [f"<html>page {i} {'x' * i}</html>".encode() for i in range(n)]
    return [warc.build_record(i, f"http://a.example/{i}", b, len(b), hashlib.sha256(b).hexdigest(), None) for i, b in enumerate(bodies)]


def test_round_trip_with_revisits(spark, scratch):
    html = "<html>" + "same " * 40 + "</html>"
    pages = [(1, "http://a", html), (2, "http://b", html), (3, None, None), (4, "http://c", "short"), (5, "http://d", "short"), (None, "u", "é\r\n\r\nWARC/1.1\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(table, scratch + "/warc")
    got = {r.page_id: r for r in warc.read_archives(spark, scratch + "/warc").collect()}
    assert len(got) == len(pages)
    for page_id, _, text in pages:
        payload = (text or "").encode()
        assert got[page_id].payload_digest == hashlib.sha256(payload).hexdigest()
        assert got[page_id].payload_bytes == len(payload)
        assert bytes(got[page_id].payload) == (b"" if page_id == 2 else payload)
    assert (got[2].record_type, got[2].refers_to, got[1].record_type, got[5].record_type) == ("revisit", 1, "response", "response")


def test_no_pages(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch + "/warc")
    assert warc.read_archives(spark, scratch + "/warc").count() == 0


def test_damaged_members_are_skipped_and_logged():
    members = records(6)
    # Deliberately corrupted bytes, made up for this test.
    broken = members[2][:30] + b"\0\0\0\0" + members[2][34:]
    found = warc.read_archive(b"".join([*members[:2], broken, *members[3:5], members[5][:-20]]))
    assert [head["WARC-Record-ID"] for head, _ in found.records] == [warc.record_id(i) for i in (0, 1, 3, 4)]
    first = len(members[0] + members[1])
    assert [gap[:2] for gap in found.gaps] == [(first, len(broken)), (sum(map(len, members[:5])), len(members[5]) - 20)]


def test_plain_archives_resume_at_version_lines():
    plain = [gzip.decompress(member) for member in records(4)]
    damaged = plain[1].replace(b"page 1", b"page ?")  # made up: no longer matches its digest
    found = warc.read_archive(plain[0] + damaged + plain[2] + b"junk" + plain[3])
    assert [payload for _, payload in found.records] == [warc.read_archive(plain[i]).records[0][1] for i in (0, 2, 3)]
    assert [gap[1] for gap in found.gaps] == [len(damaged), 4]


def ids(found: warc.Found) -> list[str]:
    return [head["WARC-Record-ID"] for head, _ in found.records]


def test_other_records_of_a_damaged_member_survive():
    plain = [gzip.decompress(member) for member in records(6)]
    # Made up for this test: one payload that doesn't match its digest, then a member with a wrong checksum.
    changed = gzip.compress(b"".join([*plain[:2], plain[2].replace(b"page 2", b"page ?"), *plain[3:]]))
    found = warc.read_archive(changed + records(1)[0])
    assert ids(found) == [warc.record_id(i) for i in (0, 1, 3, 4, 5, 0)]
    assert [gap[:2] for gap in found.gaps] == [(0, len(changed))]
    for level in (0, 6):  # level 0 leaves the version lines readable in the file itself
        whole = gzip.compress(b"".join(plain), level)
        wrong_sum = whole[:-8] + bytes(4) + whole[-4:]
        found = warc.read_archive(wrong_sum + records(1)[0])
        assert ids(found) == [warc.record_id(i) for i in (0, 1, 2, 3, 4, 5, 0)]
        assert [gap[:2] for gap in found.gaps] == [(0, len(whole))]


def test_records_before_a_cut_survive():
    whole = gzip.compress(b"".join(gzip.decompress(member) for member in records(40)))
    found = warc.read_archive(whole[: len(whole) // 2] + records(1)[0])
    got = ids(found)
    assert len(got) > 2 and got == [*(warc.record_id(i) for i in range(len(got) - 1)), warc.record_id(0)]


def test_files_are_limited_by_bytes(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 2000)
    rows = [(i, None, hashlib.sha512(str(i).encode()).hexdigest() * 4) for i in range(60)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), scratch + "/warc")
    files = spark.read.format("binaryFile").load(scratch + "/warc").select("length").collect()
    assert len(files) > 5 and max(file.length for file in files) < 3000
    assert sorted(r.page_id for r in warc.read_archives(spark, scratch + "/warc").collect()) == list(range(60))
