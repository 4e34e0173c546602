import gzip

from healthlake.llm import warc
from healthlake.llm.common import scratch_path

SCHEMA = "page_id long, url string, html string"


def _round_trip(spark, rows):
    path = scratch_path(spark, "archive")
    warc.write_archive(spark.createDataFrame(rows, SCHEMA), path)
    return warc.read_archive(spark, path)


def test_payloads_come_back_exactly(spark):
    long = "é😀\r\n\r\nWARC/1.1\r\n" * 6000
    rows = [(1, "http://a/ b", "short"), (2, "http://a/2", "short"), (3, None, long), (4, "u", "x" * 1000), (5, "u", "x" * 1000), (6, "u", "x" * 999), (7, "u", "x" * 999), (8, "u", None), (9, "u", "y" * warc.SEGMENT_BYTES)]
    found = {int(r.record_id.split(":")[2]): r for r in _round_trip(spark, rows).collect()}
    assert len(found) == len(rows) and all(r.whole for r in found.values())
    for page, _, html in rows:
        if page != 4:
            assert found[page].payload == (html or "").encode() and found[page].kind == "response"
    assert found[4].kind == "revisit" and found[4].refers_to == found[5].record_id


def test_missing_segments_are_noticed(spark):
    path = scratch_path(spark, "archive")
    warc.write_archive(spark.createDataFrame([(1, "u", "z" * 50_000)], SCHEMA), path)
    content = b"".join(gzip.decompress(r.content) for r in spark.read.format("binaryFile").load(path).select("content").collect())
    records = list(warc.records_of(content))
    assert [h["warc-segment-number"] for h, _ in records] == ["1", "2", "3", "4"]
    cut = content.replace(content[content.rindex(b"WARC/1.1", 0, content.index(b"WARC-Segment-Number: 3")):content.rindex(b"WARC/1.1")], b"")
    other = scratch_path(spark, "archive")
    spark.createDataFrame([(cut.decode(),)], "value string").write.text(other)
    row = warc.read_archive(spark, other).first()
    assert row.whole is False and row.payload is None


def test_odd_rows(spark):
    rows = [(1, "u", "q" * 60_000)] * 2 + [(None, None, None), (None, None, "n" * 2000), (None, None, "n" * 2000), (2, "u", "q" * 60_000), (2, "v", "changed")]
    found = _round_trip(spark, rows)
    assert found.count() == len(rows)
    kinds = {(r.record_id.split(":")[2], r.kind): r["count"] for r in found.groupBy("record_id", "kind").count().collect()}
    assert kinds[("1", "revisit")] == 2 and found.where("whole").count() == len(rows)
    assert _round_trip(spark, []).count() == 0
