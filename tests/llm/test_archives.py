"""ARC files of both versions through WARC and back. All archived pages are made up for the test."""

import gzip

import pytest

from linemill.llm.archives import convert, digest, iso_time, read_arc, read_warc, resolved

HTTP = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
V1 = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(about, records):
    out = b"filedesc://t.arc 0.0.0.0 19970101000000 text/plain %d\n" % len(about) + about + b"\n"
    for url, date, block in records:
        more = b" 200 - - 0 t.arc" if about is V2 else b""
        out += b"%s 192.0.2.1 %s text/html%s %d\n" % (url, date, more, len(block)) + block + b"\n"
    return out


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "arc" / "more").mkdir(parents=True)
    old = arc(V1, [(b"http://a.example/b c", b"19980203040506", HTTP + b"same\r\n\r\nhttp://x 1 19990101000000 t 3\n"), (b"http://a.example/bin", b"1998", HTTP + b"\xff\x00\r\n\x80"),
                   (b"dns:a.example", b"19980101", b"a 1"), (b"http://a.example/empty", b"19980203040506", HTTP)])
    new = arc(V2, [(b"http://b.example/", b"19970203040506", HTTP + b"same\r\n\r\nhttp://x 1 19990101000000 t 3\n"), (b"http://b.example/2", b"1999", HTTP)])
    (tmp_path / "arc" / "old.arc.gz").write_bytes(gzip.compress(old[:150]) + gzip.compress(old[150:]))  # several members
    (tmp_path / "arc" / "more" / "new.arc").write_bytes(b"stray line\n" + new + b"http://b.example/cut 192.0.2.1 1999 text/html 200 - - 0 t.arc 999\n" + HTTP + b"half")
    return tmp_path


def test_round_trip(spark, folder):
    convert(spark, f"{folder}/arc", f"{folder}/warc")
    got = read_warc(spark, f"{folder}/warc")
    rows = {r["target_uri"]: r for r in got.collect() if r["record_type"] != "warcinfo"}
    same = b"same\r\n\r\nhttp://x 1 19990101000000 t 3\n"
    payloads = {k: r["payload"] and bytes(r["payload"]) for k, r in rows.items()}
    assert payloads == {"http://a.example/b c": None, "http://a.example/bin": b"\xff\x00\r\n\x80", "dns:a.example": b"a 1", "http://a.example/empty": b"",
                        "http://b.example/": same, "http://b.example/2": None, "http://b.example/cut": b"half"}
    assert {k: r["record_type"] for k, r in rows.items() if r["record_type"] != "response"} == {
        "http://a.example/b c": "revisit", "http://b.example/2": "revisit", "dns:a.example": "resource"}
    assert all(r["intact"] is not False for r in rows.values())
    assert rows["http://b.example/cut"]["date"] == "1999-01-01T00:00:00Z"
    links = {r["target_uri"]: (r["refers_to_uri"], r["payload_bytes"], r["payload_digest"]) for r in resolved(got).collect() if r["refers_to"]}
    assert links == {"http://a.example/b c": ("http://b.example/", len(same), digest(same)), "http://b.example/2": ("http://a.example/empty", 0, digest(b""))}
    assert got.filter("record_type = 'warcinfo'").count() == 2


def test_small_payloads_can_stay(spark, folder):
    convert(spark, f"{folder}/arc", f"{folder}/warc", least=1)
    assert {r["target_uri"] for r in read_warc(spark, f"{folder}/warc").collect() if r["record_type"] == "revisit"} == {"http://a.example/b c"}


def test_no_archives(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "empty.arc").write_bytes(b"")
    convert(spark, f"{tmp_path}/arc", f"{tmp_path}/warc")
    assert read_arc(spark, f"{tmp_path}/arc").count() == 0 == read_warc(spark, f"{tmp_path}/warc").count()


def test_short_dates():
    assert iso_time("199907") == "1999-07-01T00:00:00Z"
