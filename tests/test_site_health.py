"""Broken links and outages, on small log lines made up for the tests and against
reference SQL."""

import os
from datetime import datetime, timedelta

import pytest

from lakeline.plans import site_health
from lakeline.plans.weblog import parse_access_lines
from tests.oracle import assert_same_rows, duck_frame

START = datetime(2026, 3, 2, 10)


def _at(seconds):
    return START + timedelta(seconds=seconds)


def _access(spark, hits):
    """Log lines from (line_id, seconds after ten, ip, url, status, referer)."""
    rows = [(n, START, f"{ip} - - [{_at(s):%d/%b/%Y:%H:%M:%S} +0000] \"GET {url} HTTP/1.1\" {status} 5 \"{referer}\" \"agent\"")
            for n, s, ip, url, status, referer in hits]
    return parse_access_lines(spark.createDataFrame(rows, "line_id long, received_at timestamp, line string"))


@pytest.mark.parametrize("job, sql", [
    (site_health.broken_links, site_health.BROKEN_LINKS_SQL),
    (site_health.page_outages, site_health.PAGE_OUTAGES_SQL)])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, data_dir, tables, job, sql):
    tables = os.path.join(data_dir, tables)
    assert_same_rows(job(spark, tables), duck_frame(tables, sql))


def test_only_links_to_pages_that_are_missing_now(spark):
    a = "10.0.0.1"
    hits = [(1, 0, a, "/old?x=1", 200, "/home?from=mail"), (2, 9, a, "/old", 404, "/home"), (2, 9, a, "/old", 404, "/home"),
            (3, 5, a, "/old", 301, "-"), (4, 1, a, "/back", 404, "/home"), (5, 2, a, "/back", 200, "-"), (6, 3, a, "/never", 410, "/home")]
    got = {(r.link_from, r.page): tuple(r)[2:] for r in site_health.links_to_missing_pages(_access(spark, hits)).collect()}
    assert got == {("/home", "/old"): (2, 1, _at(9), _at(5)), ("/home", "/never"): (1, 1, _at(3), None)}


def test_an_outage_lasts_until_any_other_answer(spark):
    a, b = "10.0.0.1", "10.0.0.2"
    hits = [(5, 0, a, "/p", 500, "-"), (4, 0, a, "/p", 200, "-"), (6, 3000, a, "/p?q", 503, "-"), (7, 9000, b, "/p", 500, "-"),
            (8, 9001, b, "/p", 404, "-"), (9, 9001, b, "/p", 500, "-"), (10, 4000, b, "/r", 200, "-")]
    got = sorted(tuple(r) for r in site_health.outages(_access(spark, hits)).collect())
    assert got == [("/p", 5, _at(0), _at(9000), _at(9001), 3, 2), ("/p", 9, _at(9001), _at(9001), None, 1, 1)]
