"""Profiles from headed CSV files: exact text, columns by header, repeated loads."""

from __future__ import annotations

import os

from portlens.plans import ingest, mining
from tests.conftest import data_dir

# Made-up profile rows with signs that CSV files must quote.
ORDER_A = """id,src_ip,first_seen,ports_scanned_str,Packets,mirai,Country,lifetime
1,10.0.0.1,2025-03-03 23:59:59.999999,80,5,True,BR,1.5
2,10.0.0.2,2025-03-04 00:00:00.000000," 023-23 ",,False,"a ""b"",c\\",0.0
1,10.0.0.1,2025-03-03 23:59:59.999999,80,5,True,BR,1.5
"""
ORDER_B = """Country,ports_scanned_str,id,first_seen,mirai,extra
"\\",2323-11-22,3,2025-03-04 12:00:00.5,1,x
"",,4,2025-03-04 12:00:00.5,,x
BR,80,5,2025-03-04 12:00:00.5,0,"x,y"
"""


def put(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_files_of_two_column_orders_load_once(spark, scratch_dir):
    csv, tables = os.path.join(scratch_dir, "in put"), os.path.join(scratch_dir, "tables")
    put(csv, "a b.csv", ORDER_A)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        first = ingest.load_profile_csv(spark, csv, tables)
        assert first.count() == 2
        put(csv, "b.csv", ORDER_B)
        put(csv, "empty.csv", "")
        for _ in range(2):
            loaded = ingest.load_profile_csv(spark, csv, tables)
            assert loaded.count() == 5
        assert all(f.endswith(".zstd.parquet") for f in loaded.inputFiles())
        rows = {r.id: r for r in loaded.selectExpr("*", "unix_micros(first_seen) % 86400000000 AS at").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [(str(rows[i].day), rows[i]["at"]) for i in (1, 2, 3)] == [("2025-03-03", 86_399_999_999), ("2025-03-04", 0), ("2025-03-04", 43_200_500_000)]
    assert [rows[i].ports_scanned_str for i in range(1, 6)] == ["80", " 023-23 ", "2323-11-22", None, "80"]
    assert [rows[i].Country for i in range(1, 6)] == ["BR", 'a "b",c\\', "\\", None, "BR"]
    assert [rows[i].mirai for i in range(1, 6)] == [True, False, True, None, False]
    assert dict(loaded.dtypes)["day"] == "date" and rows[2].Packets is None and rows[1].lifetime == 1.5


def test_mining_accepts_the_loaded_table(spark, scratch_dir):
    tables = data_dir("sf0.001")
    profiles = spark.read.parquet(f"{tables}/scanner_profiles.parquet")
    csv = os.path.join(scratch_dir, "csv")
    (profiles.write.option("header", True).option("escape", '"').option("timeZone", "UTC").option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(csv))
    ingest.load_profile_csv(spark, csv, os.path.join(scratch_dir, "tables"))
    pairs = [sorted(map(str, mining.frequent_port_pairs(spark, t).collect())) for t in (tables, os.path.join(scratch_dir, "tables"))]
    assert pairs[0] == pairs[1] and pairs[0]
