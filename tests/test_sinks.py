"""Typed sinks round-trip, also for empty results."""

from __future__ import annotations

import glob
import os
from portlens.sources.tables import read_profiles


def test_csv_profiles_keep_ports_as_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "p.csv")
    with open(path, "w") as f:
        f.write("id,ports_scanned_str,Packets,mirai\n1,2323-11-22,5,1\n2,80,x,0\n3,,7,\n")
    rows = {r.id: r for r in read_profiles(spark, path, "csv").collect()}
    assert rows[1].ports_scanned_str == "2323-11-22" and rows[1].mirai is True
    assert rows[2].Packets is None and rows[2].mirai is False
    assert rows[3].ports_scanned_str is None and rows[3].mirai is None and rows[3].Country is None
