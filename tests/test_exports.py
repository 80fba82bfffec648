"""Parsing raw export lines: header matching, quarantine and file quality."""

from __future__ import annotations

import datetime as dt

from portlens.sources.exports import classify_lines, file_quality, latest_profiles, quarantined

RECEIVED = dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc)
LATER = dt.datetime(2025, 3, 6, tzinfo=dt.timezone.utc)

# Export lines made up for the tests: two column orders, quotes, 1/0 labels
# and every kind of bad line.
H1 = "src_ip,id,ports_scanned_str,numports,Packets,Bytes,lifetime,MinUniqueDests,MaxUniqueDests,first_seen,last_seen,Country,mirai"
H2 = "id,src_ip,first_seen,last_seen,lifetime,ports_scanned_str,numports,Packets,Bytes,MinUniqueDests,mirai,Country"
LINES = [
    ("a.csv", 1, H1, RECEIVED),
    ("a.csv", 2, "10.0.0.1,1,23-2323,2,4,160,1.5,1,9,2025-03-03 00:00:01.000,2025-03-03 00:01:01.500,BR,True", RECEIVED),
    ("a.csv", 3, "10.0.0.2,2,80,,n/a,10,2.0,1,1,2025-03-03 01:00:00.000,2025-03-03 01:00:01.000,US,False", RECEIVED),
    ("a.csv", 4, "", RECEIVED),
    ("a.csv", 5, H1, RECEIVED),
    ("a.csv", 6, "10.0.0.3,3,22,1", RECEIVED),
    ("a.csv", 6, "10.0.0.3,3,22,1", RECEIVED),
    ("a.csv", 7, "10.0.0.4,4,22,1,,,,,,,,,", RECEIVED),
    ("b.csv", 1, H2, LATER),
    ("b.csv", 2, '1,"10.0.0.9",2025-03-03 00:00:01.000,2025-03-03 00:01:01.500,1.5,"23-2323",2,5,160,1,1,"BR "', LATER),
    ("b.csv", 3, "5,10.0.0.5,2025-03-03 00:00:01.000,2025-03-03 00:01:01.500,1.5,80,1,12e3x,160,1,0,CN", LATER),
    ("b.csv", 4, "6,10.0.0.6,2025-03-03 00:00:01,2025-03-03 00:01:01.500,1.5,80,1,1,160,1,0,CN", LATER),
    ("b.csv", 5, "7,10.0.0.7,2025-03-03 00:00:01.000,2025-03-03 00:01:01.500,NaN,80,1,1,160,1,yes,CN", LATER),
]
SCHEMA = "export_file string, line_no bigint, line string, received_at timestamp"


def test_classification_and_quarantine(spark):
    c = classify_lines(spark.createDataFrame(LINES, SCHEMA)).cache()
    kinds = {(r.export_file, r.line_no): (r.kind, r.reason) for r in c.collect()}
    assert kinds[("a.csv", 1)] == ("header", None)
    assert kinds[("a.csv", 2)] == ("valid", None)
    assert kinds[("a.csv", 3)] == ("invalid", "bad_Packets")
    assert kinds[("a.csv", 4)] == ("blank", None)
    assert kinds[("a.csv", 5)] == ("header_repeat", None)
    assert kinds[("a.csv", 6)] == ("invalid", "field_count")
    assert kinds[("a.csv", 7)] == ("valid", None)
    assert kinds[("b.csv", 3)] == ("invalid", "bad_Packets")
    assert kinds[("b.csv", 4)] == ("invalid", "bad_first_seen")
    assert kinds[("b.csv", 5)][0] == "invalid"
    q = {(r.export_file, r.line_no) for r in quarantined(c).collect()}
    assert q == {("a.csv", 3), ("a.csv", 6), ("b.csv", 3), ("b.csv", 4), ("b.csv", 5)}


def test_latest_version_wins_and_types(spark):
    c = classify_lines(spark.createDataFrame(LINES, SCHEMA))
    p = {r.id: r for r in latest_profiles(c).collect()}
    assert set(p) == {1, 4}
    one = p[1]
    assert one.export_file == "b.csv" and one.src_ip == "10.0.0.9" and one.Country == "BR "
    assert one.mirai is True and one.Packets == 5 and one.ports_scanned_str == "23-2323"
    assert one.first_seen.replace(tzinfo=None) == dt.datetime(2025, 3, 3, 0, 0, 1)
    assert p[4].numports == 1 and p[4].Packets is None and p[4].mirai is None


def test_file_quality_law(spark):
    q = {r.export_file: r for r in file_quality(classify_lines(spark.createDataFrame(LINES, SCHEMA))).collect()}
    a = q["a.csv"]
    assert (a.lines, a.header_repeats, a.blank, a.valid, a.invalid) == (7, 1, 1, 2, 2)
    for r in q.values():
        assert r.lines == 1 + r.header_repeats + r.blank + r.valid + r.invalid
