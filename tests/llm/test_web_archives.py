"""Archives read back as written, by the library and by plain gzip and text handling."""

import base64
import gzip
import hashlib
import os

import pytest

from creditmart.llm import jobs, web_archives

#: Made-up pages: (page_id, url, html).
PAGES = [
    (3, "http://a.example/x", "<p>one</p>"),
    (1, "http://a.example/y", "<p>one</p>"),
    (2, None, "<p>één\r\n\r\nWARC/1.1\r\n</p>"),
    (9, "http://a.example/\r\nWARC-Type: metadata", None),
    (4, "http://b.example/", ""),
    (5, "http://b.example/", "<p>" + "long " * 40_000 + "</p>"),
    (None, "http://c.example/", "<p>one</p>"),
    (3, "http://a.example/x", "<p>one</p>"),
]


def expected(pages, least_bytes=0):
    """Type, size, digest and target of each page, worked out one by one."""
    rows = []
    for key, _, html in pages:
        body = (html or "").encode()
        same = [k for k, _, h in pages if (h or "").encode() == body and k is not None]
        revisit = len(body) >= least_bytes and same and key != max(same)
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        rows.append((key, len(body), digest, "revisit" if revisit else "response", max(same) if revisit else None))
    return sorted(rows, key=str)


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string")


def read_back(spark, folder):
    found = web_archives.read_archives(spark, folder).selectExpr(
        "cast(key as long)", "payload_bytes", "payload_digest", "record_type", "cast(refers_to as long)"
    )
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_records_read_back(spark, pages, tmp_path, least_bytes):
    web_archives.write_archives(pages, str(tmp_path / "a"), least_bytes=least_bytes)
    assert read_back(spark, str(tmp_path / "a")) == expected(PAGES, least_bytes)
    stored = {r.key: r.payload for r in web_archives.read_archives(spark, str(tmp_path / "a"), payloads=True).collect()}
    assert bytes(stored["5"]).decode() == PAGES[5][2] and stored["1"] is None
    with pytest.raises(FileExistsError):
        web_archives.write_archives(pages, str(tmp_path / "a"))


def test_files_depend_on_records_alone(spark, pages, tmp_path):
    many = pages.selectExpr("explode(sequence(1, 60)) n", "*").selectExpr("page_id * 100 + n page_id", "url", "concat(n, html) html")
    files = []
    for folder, order in [("a", many), ("b", many.orderBy("html").repartition(5))]:
        web_archives.write_archives(order, str(tmp_path / folder), file_bytes=700)
        names = sorted(f for f in os.listdir(tmp_path / folder) if f.endswith(".gz"))
        files.append([(f, (tmp_path / folder / f).read_bytes()) for f in names])
        assert not [f for f in os.listdir(tmp_path / folder) if f.startswith("_")]
    assert files[0] == files[1]
    # Files close once they have reached the size, and hold the records in order.
    shards = [name.split("-")[0] for name, _ in files[0]]
    last = {shard: i for i, shard in enumerate(shards)}
    assert all(len(data) >= 700 for i, (name, data) in enumerate(files[0]) if i not in last.values())
    text = b"".join(gzip.decompress(data) for _, data in files[0])
    keys = [int(line.split(b":")[-1][:-1] or 0) for line in text.split(b"\r\n") if line.startswith(b"WARC-Record-ID: <urn:record:")]
    assert keys == sorted(keys) and len(keys) == 7 * 60


def test_empty_table_and_damage(spark, pages, tmp_path):
    web_archives.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert web_archives.read_archives(spark, str(tmp_path / "none")).count() == 0
    web_archives.write_archives(pages.where("page_id = 5"), str(tmp_path / "one"))
    (name,) = [f for f in os.listdir(tmp_path / "one") if f.endswith(".gz")]
    plain = gzip.decompress((tmp_path / "one" / name).read_bytes())
    (tmp_path / "one" / name).write_bytes(gzip.compress(plain.replace(b"long long", b"lung long", 1)))
    with pytest.raises(Exception, match="record 5 is damaged"):
        web_archives.read_archives(spark, str(tmp_path / "one")).collect()


def test_job_over_whole_table(spark, small):
    rows = jobs.archived_pages(spark, small).collect()
    pages = [(r.page_id, r.url, r.html) for r in jobs.read_table(spark, small, "pages").collect()]
    assert sorted((tuple(r)[:5] for r in rows), key=str) == expected(pages)
    assert {r.page_id: r.url for r in rows} == {key: url for key, url, _ in pages}
