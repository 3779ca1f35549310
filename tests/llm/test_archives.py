"""Conversion of small ARC files, written by hand, to WARC and back."""

import gzip
import hashlib
import os

from claimscope.llm import archives

PAGE = b"<html>" + b"same page " * 20 + b"</html>"


def arc_file(version, records):
    fields = "URL IP-address Archive-date Content-type Archive-length"
    block = f"{version} 0 Test\n{fields}\n".encode()
    extra = b"" if version == 1 else b" 200 - - 0 t.arc"
    out = b"filedesc://t.arc 0.0.0.0 19960101000000 text/plain" + extra + b" %d\n" % len(block) + block + b"\n"
    for url, date, body in records:
        out += f"{url} 1.2.3.4 {date} text/html".encode() + extra + b" %d\n" % len(body) + body + b"\n"
    return out


def http(payload, n):
    return b"HTTP/1.0 200 OK\r\nX-Page-Id: %d\r\nContent-Length: %d\r\n\r\n" % (n, len(payload)) + payload


def test_round_trip_with_revisits(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/arc")
    tricky = "line\r\n\r\nWARC/1.0\r\n é".encode() * 9
    with open(f"{scratch_dir}/arc/one.arc", "wb") as f:
        f.write(arc_file(1, [("http://a/x y", "19970101000002", http(PAGE, 2)), ("http://b/", "19970101000003", http(tricky, 3)), ("http://c/", "bad", b"plain body")]))
    with gzip.open(f"{scratch_dir}/arc/two.arc.gz", "wb") as f:
        f.write(arc_file(2, [("http://a/", "19970101000001", http(PAGE, 1)), ("http://d/", "19970101000004", http(b"", 4)), ("http://e/", "19970101000005", http(b"", 5))]))

    archives.convert(spark, f"{scratch_dir}/arc", f"{scratch_dir}/warc")
    back = archives.read_warc(spark, f"{scratch_dir}/warc")
    by_url = {r.url: r for r in back.collect()}
    assert len(by_url) == 6
    assert by_url["http://a/x y"].record_type == "revisit" and by_url["http://a/x y"].refers_to == by_url["http://a/"].record_id
    assert bytes(by_url["http://b/"].payload) == tricky and by_url["http://b/"].date == "1997-01-01T00:00:03Z"
    assert by_url["http://c/"].record_type == "resource" and by_url["http://c/"].date == "1970-01-01T00:00:00Z"

    pages = {r.page_id: tuple(r)[1:] for r in archives.page_records(back).collect() if r.page_id}
    digest = lambda b: hashlib.sha256(b).hexdigest()
    assert pages == {
        1: (len(PAGE), digest(PAGE), "response", None),
        2: (len(PAGE), digest(PAGE), "revisit", 1),
        3: (len(tricky), digest(tricky), "response", None),
        4: (0, digest(b""), "response", None),
        5: (0, digest(b""), "response", None),
    }
