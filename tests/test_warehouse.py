"""Warehouse tables over JDBC: sliced reads, replaced outputs, log append by name.

Uses an embedded, file-backed Derby database that only this process opens.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dqsieve.sources import tables

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _db(tmp_path) -> str:
    return f"jdbc:derby:{tmp_path}/db;create=true"


def test_sliced_read_returns_every_row_once(spark, tmp_path):
    url = _db(tmp_path)
    # Made-up rows, including a NULL split value and values outside the bounds.
    rows = [(f"r{i}", None if i == 3 else i * 10, "x" * (i % 4)) for i in range(12)]
    spark.createDataFrame(rows, "record_id string, k bigint, t string").write.jdbc(
        url, "SRC", mode="overwrite", properties=DRIVER)
    for slices in (1, 3, 7):
        back = tables.read_jdbc(spark, url, "SRC", "k", 20, 60, slices, DRIVER)
        assert Counter(map(tuple, back.collect())) == Counter(rows)
    assert tables.jdbc_bounds(spark, url, "SRC", "k", DRIVER) == (0, 110)


def test_command_line_run_against_the_warehouse(spark, tmp_path, capsys):
    from helpers import STARTER_CHECKS, RULES_SCHEMA, CHECKS_SCHEMA

    from dqsieve.plans import cli

    url = _db(tmp_path)
    # Made-up staging rows and one reference table.
    spark.createDataFrame([("a", 1, "US"), ("b", None, "XX"), ("c", 3, "US"), (None, 4, "DE")],
                          "record_id string, v bigint, country string").write.jdbc(
        url, "APP.SRC", mode="overwrite", properties=DRIVER)
    spark.createDataFrame([("US",), ("DE",)], "code string").write.jdbc(
        url, "APP.CODES", mode="overwrite", properties=DRIVER)
    spark.createDataFrame([
        (1, 1, "t", "v", 1, None, None, True),
        (2, 6, "t", "country", 1, None, '{"ref_table": "CODES", "ref_column": "code"}', True),
    ], RULES_SCHEMA).write.jdbc(url, "APP.RULES", mode="overwrite", properties=DRIVER)
    spark.createDataFrame(STARTER_CHECKS, CHECKS_SCHEMA).write.jdbc(
        url, "APP.CHECKS", mode="overwrite", properties=DRIVER)
    args = ["--schema", "APP", "--rules", "RULES", "--checks", "CHECKS", "--source", "SRC",
            "--quarantine-table", "QUAR", "--passed-table", "PASSED", "--log-table", "DQ_LOG",
            "--jdbc-url", url, "--jdbc-driver", DRIVER["driver"], "--split-column", "v", "--slices", "3"]
    assert cli.main(args) == 0
    assert "passed=3 quarantined=1" in capsys.readouterr().out
    quarantined = spark.read.jdbc(url, "APP.QUAR", properties=DRIVER).collect()
    assert [r.record_id for r in quarantined] == ["b"]
    assert spark.read.jdbc(url, "APP.DQ_LOG", properties=DRIVER).count() == 2
