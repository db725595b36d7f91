"""Archives are a round trip: every page comes back, found by its URL."""

import base64
import gzip
import hashlib
import os

import pytest

from hirelens.llm import warc

SCHEMA = "page_id long, url string, html string, key string, file string"


def pages():
    texts = ["<p>one</p>", "<p>zwölf</p>", "", None, "x" * 300_000, "\r\n\r\nHTTP/1.1\r\n"]
    urls = ["http://a.example.org/x?q=1#top", "https://www.B.example.org:8080", None, "", "no url\r\nWARC-Type: x", "https://é.example/ü"]
    rows = [(i, urls[i % 6] and urls[i % 6] + str(i // 40), texts[i * 7 % 11 % 6]) for i in range(400)]
    rows += [(1000 + i, "http://hot.example.org/", "copy") for i in range(300)]
    return [*rows, rows[3], rows[5], (None, "http://n.example", "copy"), (None, None, "only here")]


def expected(rows):
    data = [(i, (html or "").encode()) for i, _, html in rows]
    first = {}
    for i, payload in data:
        if i is not None:
            first[payload] = min(i, first.get(payload, i))
    out = []
    for i, payload in data:
        low = first.get(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        out.append((i, len(payload), digest, "response" if i == low else "revisit", None if i == low else low))
    return sorted(out, key=repr)


def test_every_page_comes_back_through_the_index(spark):
    table = spark.createDataFrame([(*r, "clash", "clash") for r in pages()], SCHEMA).repartition(5)
    folder = warc.run_folder(spark, "warc_test")
    captures = warc.write_archives(table, f"{folder}/archives")
    index = warc.write_index(captures, f"{folder}/index")
    rows = warc.read_records(warc.look_up(table, index)).collect()
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows]
    assert sorted(got, key=repr) == expected(pages())
    texts = {i: (html or "").encode() for i, _, html in pages()}
    assert all(bytes(r.payload) == texts[r.page_id] for r in rows if r.record_type == "response")

    one = warc.look_up(table.where("page_id = 1007"), index).collect()
    assert [(r.page_id, r.key) for r in one] == [(1007, "org,example,hot)/")]
    assert warc.look_up(spark.createDataFrame([(5, "http://nowhere.example/")], "page_id long, url string"), index).count() == 0

    files = {r.file.removeprefix("file:") for r in captures.collect()}
    whole = b"".join(gzip.open(f).read() for f in files)  # archives are ordinary gzip files
    assert whole.count(b"WARC/1.1\r\n") == len(pages()) and all(os.path.getsize(f) for f in files)


def test_lookup_across_blocks(monkeypatch, folder):
    monkeypatch.setattr(warc, "BLOCK_LINES", 4)
    lines = [(f"k{i // 3:03}", i // 6, "f", i, 1) for i in range(60)]  # each capture three times over
    out, blocks = warc.Output(folder, ".gz"), []
    for at in range(0, 60, 4):
        blocks.append([*lines[at][:2], *out.add("\n".join(map(warc.json.dumps, lines[at : at + 4])).encode()), 4])
    out.close()
    files = []
    for part in (blocks[:7], blocks[7:]):
        directory = warc.Output(folder, ".gz")
        files.append((*part[0][:2], *directory.add("\n".join(map(warc.json.dumps, part)).encode()), 28))
        directory.close()
    index = warc.CaptureIndex(files)
    for key, page_id in {line[:2] for line in lines}:
        assert sorted(f[3] for f in index.find(key, page_id)) == [line[3] for line in lines if line[:2] == (key, page_id)]
    assert not list(index.find("a", 1)) and not list(index.find("k0015", 0)) and not list(index.find("z", None))


def test_keys_and_damage():
    assert warc.url_key("HTTPS://user@WWW.Sub.Example.org:81/A?b=1#c") == "org,example,sub:81)/A?b=1"
    assert warc.url_key("http://x.org") == "org,x)/" and warc.url_key("http://x.org?q") == "org,x)?q" and warc.url_key(None) == ""
    data = warc.record(1, "http://x.org", b"body", None)
    assert warc.parse_record(data)["payload"] == b"body"
    with pytest.raises(ValueError):
        warc.parse_record(data.replace(b"\r\n\r\nbody", b"\r\n\r\nbodz"))


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    folder = warc.run_folder(spark, "warc_test")
    index = warc.write_index(warc.write_archives(table, folder), folder)
    assert warc.read_records(warc.look_up(table, index)).count() == 0
