"""Merging small landed files by day: nothing lost, repeated or altered."""

import glob
import os
from collections import Counter
from datetime import datetime, timedelta

from lakeline.plans import landing

SCHEMA = "file_name string, file_time timestamp, line_no int, line string"
START = datetime(2026, 3, 2, 10)


def _files(spark, *numbers):
    """Made-up files of three lines; each day has ten of them."""
    rows = [(f"f{k}", START + timedelta(days=k // 10), n, f" line {n}\r" if n else "") for k in numbers for n in range(3)]
    return spark.createDataFrame(rows, SCHEMA)


def _rows(df):
    return Counter((r.source, r.file_name, r.line_no, r.line, str(r.day)) for r in df.collect())


def _expected(**feeds):
    return Counter((source, f"f{k}", n, f" line {n}\r" if n else "", f"2026-03-{2 + k // 10:02d}") for source, ks in feeds.items() for k in ks for n in range(3))


def test_only_days_of_new_files_are_written_and_readers_see_one_version(spark, tmp_dir):
    folder = f"{tmp_dir}/merged"

    def parts(n):
        return {os.path.relpath(p, f"{folder}/lines/batch_id={n}") for p in glob.glob(f"{folder}/lines/batch_id={n}/source=*/day=*")}
    feeds = {"staff": _files(spark, *range(18)), "people": _files(spark, 3)}
    before = landing.merge_landed(feeds, folder)
    assert _rows(before) == _expected(staff=range(18), people=[3])
    assert len(glob.glob(f"{folder}/lines/batch_id=0/source=staff/day=*/part-*")) == 2

    more = {"staff": _files(spark, *range(25)), "people": _files(spark, 3)}
    landing.merge_landed(more, folder)
    assert parts(1) == {"source=staff/day=2026-03-03", "source=staff/day=2026-03-04"}
    assert _rows(before) == _expected(staff=range(18), people=[3])  # a reader from before the merge
    os.remove(f"{folder}/merged/batch_id=1/_SUCCESS")  # as if the run had stopped before its end
    assert _rows(landing.merged_lines(spark, folder)) == _expected(staff=range(18), people=[3])
    for _ in range(2):
        assert _rows(landing.merge_landed(more, folder)) == _expected(staff=range(25), people=[3])
    assert not os.path.exists(f"{folder}/lines/batch_id=2")


def test_landed_tables_keep_every_line(spark, data_dir):
    odd = f"{data_dir}/odd"
    found = landing.landing_compaction(spark, odd)
    assert found.columns == ["source", "day", "file_name", "file_time", "line_no", "line"]
    whole = Counter()
    for source, table in landing.LINE_SOURCES.items():
        whole.update((source, *r) for r in spark.read.parquet(f"{odd}/{table}.parquet").select("file_name", "file_time", "line_no", "line").collect())
    assert Counter((r.source, r.file_name, r.file_time, r.line_no, r.line) for r in found.collect()) == whole
