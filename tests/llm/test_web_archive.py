"""Round trips of web pages through WARC archives."""

import base64
import hashlib

from heldout.llm.web_archive import archived_pages, read_records, write_archives


def test_round_trip(spark, scratch):
    pages = [(i, f"http://a/{i}", ["<p>é</p>", None, "", "a\r\n\r\nb\r\n\r\n", "\n", "x" * 300_000][i % 6] if i < 40 else f"page {i}") for i in range(60)]
    pages.append((70, None, "WARC/1.1\r\nContent-Length: 5\r\n\r\n"))
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = {r.page_id: r for r in archived_pages(spark, scratch).collect()}
    assert len(got) == len(pages)
    for i, _, html in pages:
        data = (html or "").encode()
        largest = max(j for j, _, other in pages if (other or "") == (html or ""))
        want = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        want += ("response", None) if i == largest else ("revisit", largest)
        assert tuple(got[i][1:5]) == want


def test_selected_records_and_odd_rows(spark, scratch):
    rows = [(None, "u", "same", 1), (5, "u", "same", 1), (5, "u", "same", 1), (6, "line\nbreak", "small", 1), (7, "u", "small", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, length int")
    index = write_archives(pages, f"{scratch}/a", smallest_revisit=5)
    assert index.count() == 5
    (one,) = read_records(index.where("page_id = 7"), f"{scratch}/a").collect()
    assert one.record.endswith(b"\r\n\r\nsmall\r\n\r\n") and b"WARC-Type: response" in one.record
    kinds = [(r.page_id, b"WARC-Type: revisit" in r.record) for r in read_records(index, f"{scratch}/a").collect()]
    assert sorted(kinds, key=str) == [(5, False), (5, False), (6, True), (7, False), (None, False)]
    assert write_archives(pages.limit(0), f"{scratch}/b").count() == 0
