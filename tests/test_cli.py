"""The command-line run: exit codes, outputs and untouched outputs on error."""

from __future__ import annotations

import os

from helpers import STARTER_CHECKS, checks_df, rules_df

from dqsieve.plans import cli


def _folder(spark, base, rules):
    # Made-up staging rows: one NULL name, one repeated id.
    spark.createDataFrame([("a", "x"), ("b", None), ("b", "y"), ("c", "z")],
                          "record_id string, name string").write.parquet(f"{base}/src.parquet")
    rules_df(spark, rules).write.parquet(f"{base}/rules.parquet")
    checks_df(spark, STARTER_CHECKS).write.parquet(f"{base}/checks.parquet")
    for ref in ("dq_accounts", "dq_countries"):
        spark.createDataFrame([(1,)], "id int").write.parquet(f"{base}/{ref}.parquet")


def _args(base):
    return ["--schema", base, "--rules", "rules", "--checks", "checks", "--source", "src",
            "--quarantine-table", f"{base}/out_q", "--passed-table", f"{base}/out_p",
            "--log-table", f"{base}/out_log"]


def test_success_exits_zero_and_writes_three_outputs(spark, tmp_path, capsys):
    base = str(tmp_path)
    _folder(spark, base, [(1, 1, "t", "name", 1, None, None, True)])
    assert cli.main(_args(base)) == 0
    assert "passed=2 quarantined=1" in capsys.readouterr().out
    assert spark.read.parquet(f"{base}/out_q").count() == 2
    assert spark.read.parquet(f"{base}/out_p").count() == 2
    log = spark.read.parquet(f"{base}/out_log").collect()
    assert len(log) == 1 and log[0].batch_id >= 0


def test_two_invocations_draw_different_batch_ids(spark, tmp_path):
    base = str(tmp_path)
    _folder(spark, base, [(1, 1, "t", "name", 1, None, None, True)])
    first = cli.run_cli(_args(base), spark=spark).first().batch_id
    second = cli.run_cli(_args(base), spark=spark).first().batch_id
    assert first != second


def test_missing_argument_is_a_usage_error(tmp_path):
    assert cli.main(_args(str(tmp_path))[:-2]) == 1


def test_rule_error_exits_one_and_writes_nothing(spark, tmp_path):
    base = str(tmp_path)
    _folder(spark, base, [(1, 2, "t", "name", 1, None, '{"min": 0}', True)])
    assert cli.main(_args(base)) == 1
    assert not any(os.path.exists(f"{base}/{o}") for o in ("out_q", "out_p", "out_log"))


def test_tables_named_only_in_a_template_are_found(spark, tmp_path):
    base = str(tmp_path)
    _folder(spark, base, [(1, 60, "t", "name", 1, None, None, True), (2, 61, "t", "name", 0, None, None, True)])
    spark.createDataFrame([("x",), ("y",)], "code string").write.parquet(f"{base}/codes.parquet")
    spark.createDataFrame([(1, "y")], "n int, code string").write.parquet(f"{base}/more_codes.parquet")
    # A view that an earlier run left, with other rows, does not count.
    spark.createDataFrame([("q",)], "code string").createOrReplaceTempView("codes")
    template = "SELECT record_id FROM {table_name} WHERE {column_name} NOT IN (SELECT code FROM codes)"
    joined = ("WITH c AS (SELECT m.code FROM more_codes m JOIN codes USING (code)) "
              "SELECT record_id FROM {table_name} WHERE {column_name} IN (SELECT code FROM c);")
    checks_df(spark, [(60, "known", template, None), (61, "joined", joined, None)]).write.mode("overwrite").parquet(
        f"{base}/checks.parquet")
    assert cli.main(_args(base)) == 0
    assert [r.record_id for r in spark.read.parquet(f"{base}/out_q").collect()] == ["c"]
    log = {r.check_id: r.failed_rows for r in spark.read.parquet(f"{base}/out_log").collect()}
    assert log == {60: 1, 61: 1}
    checks_df(spark, [(60, "known", template.replace("codes", "nowhere"), None), (61, "joined", joined, None)]).write.mode(
        "overwrite").parquet(f"{base}/checks.parquet")
    assert cli.main(_args(base)) == 1
