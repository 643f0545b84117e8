"""ARC parsing and the round trip through WARC files, on archives written out by hand."""

import hashlib

import pytest

from ledgerline.llm.web_archives import arc_records, captures, parse_arc, read_warc, warc_date, write_warc


def arc(version, blocks):
    """A made-up ARC archive of version 1 or 2."""
    about = b"%d 0 test\nfields\n" % version
    out = b"filedesc://t.arc 0.0.0.0 20240101000000 text/plain %d\n" % len(about) + about
    extra = b"" if version == 1 else b"200 - - 7 t.arc "
    for i, block in enumerate(blocks):
        out += b"\nhttp://a.org/%d 192.0.2.1 2024010112000%d text/html %s%d\n" % (i, i, extra, len(block)) + block
    return out


def http(number, payload):
    return b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Number: %d\r\n\r\n" % number + payload


def test_both_versions_parse_by_declared_length():
    blocks = [b"one\n\nhttp://x 1 2 3 4\n", b"", b"\r\n"]
    for version in (1, 2):
        assert [r.block for r in parse_arc(arc(version, blocks))] == blocks
        assert [r.date for r in parse_arc(arc(version, blocks))][1] == "20240101120001"
    with pytest.raises(ValueError, match="more than are left"):
        list(parse_arc(arc(1, [b"cut short"])[:-3]))
    with pytest.raises(ValueError, match="filedesc"):
        list(parse_arc(b"http://a 1 2 3 0\n"))
    assert warc_date("20240203") == "2024-02-03T00:00:00Z"


def test_round_trip_keeps_every_payload(spark, tmp_path):
    long, tricky = b"x" * 150, b"\r\n\r\nWARC/1.1\r\n\xff\xfe\x00 latin \xe9" * 9
    payloads = {7: long, 3: long, 9: long, 4: tricky, 5: b"short", 6: b"short", 8: b"", 2: b"y" * 3_000_000}
    blocks = [http(n, p) for n, p in payloads.items()]
    archives = spark.createDataFrame([(bytearray(arc(1, blocks[:4])), 1), (bytearray(arc(2, blocks[4:])), 2)],
                                     "content binary, capture int")
    write_warc(arc_records(archives, "X-Number"), str(tmp_path / "warc"))
    files = spark.read.format("binaryFile").load(str(tmp_path / "warc"))
    warc = read_warc(files, "X-Number")
    stored = {r.capture: bytes(r.payload) for r in warc.where("type = 'response'").collect()}
    assert stored == {n: p for n, p in payloads.items() if n not in (7, 9)}
    got = {r.capture: tuple(r)[1:] for r in captures(warc).collect()}
    assert got == {n: (len(p), hashlib.sha256(p).hexdigest(), "revisit" if n in (7, 9) else "response",
                       3 if n in (7, 9) else None) for n, p in payloads.items()}
    assert warc.where("declared_digest <> payload_digest and type <> 'revisit'").count() == 0


def test_plain_content_and_no_archives(spark, tmp_path):
    archives = spark.createDataFrame([(bytearray(arc(1, [b"plain text"])),), (None,)], "content binary")
    write_warc(arc_records(archives, "X-Number"), str(tmp_path / "plain"))
    row = read_warc(spark.read.format("binaryFile").load(str(tmp_path / "plain")), "X-Number").first()
    assert (row.type, bytes(row.payload), row.capture) == ("resource", b"plain text", None)
    write_warc(arc_records(archives.limit(0), "X-Number"), str(tmp_path / "none"))
    none = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(str(tmp_path / "none"))
    assert captures(read_warc(none, "X-Number")).collect() == []
