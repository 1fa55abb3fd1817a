"""Command-line run: ``python -m dqsieve.plans.cli --schema ... --log-table ...``.

Seven required arguments name the schema, the rule table, the check table,
the source and the three outputs.  The schema is either a catalog database
(tables are ``schema.name``) or a folder of tables (``folder/name.parquet``);
an output given as a path is used as it is.  With ``--jdbc-url`` every table
is a warehouse table ``schema.name`` read and written over JDBC; the source
can be read in parallel slices of a numeric ``--split-column``.  Tables that
check templates name are looked up in the schema too.  The run draws a fresh random
63-bit batch id and one start time, validates and routes, prints the summary
and exits 0; on any error, usage errors included, it exits 1, and since checks
run before any write, the outputs are left as they were.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from dqsieve.plans import pipeline
from dqsieve.plans.references import register_named_tables
from dqsieve.session import release, tune
from dqsieve.sources import tables
from dqsieve.sources.warehouse import Warehouse


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="dqsieve", description="Validate a staging table and route its records.")
    p.add_argument("--schema", required=True, help="catalog database, or folder of Parquet tables")
    p.add_argument("--rules", required=True, help="rule table")
    p.add_argument("--checks", required=True, help="check catalog table")
    p.add_argument("--source", required=True, help="staging table under test")
    p.add_argument("--quarantine-table", required=True, help="quarantine output, replaced each run")
    p.add_argument("--passed-table", required=True, help="passed output, replaced each run")
    p.add_argument("--log-table", required=True, help="audit log, appended")
    p.add_argument("--format", default="parquet", help="storage format of the outputs")
    p.add_argument("--dedupe", action="store_true", help="keep one row per record id first")
    p.add_argument("--key", default="record_id", help="record id column")
    p.add_argument("--jdbc-url", help="read and write warehouse tables of --schema over this JDBC URL")
    p.add_argument("--jdbc-driver", help="JDBC driver class")
    p.add_argument("--jdbc-user", help="warehouse user (password from the environment variable "
                                       "named by --jdbc-password-env)")
    p.add_argument("--jdbc-password-env", default="DQSIEVE_JDBC_PASSWORD",
                   help="environment variable holding the warehouse password")
    p.add_argument("--split-column", help="numeric source column to read the source in parallel slices")
    p.add_argument("--slices", type=int, default=8, help="number of parallel source slices")
    return p


def _jdbc_properties(args) -> dict[str, str]:
    import os

    props = {}
    if args.jdbc_driver:
        props["driver"] = args.jdbc_driver
    if args.jdbc_user:
        props["user"] = args.jdbc_user
        password = os.environ.get(args.jdbc_password_env)
        if password is not None:
            props["password"] = password
    return props


def _warehouse_run(spark: SparkSession, args) -> DataFrame:
    """Rules, checks, source, referenced tables and outputs all in the warehouse."""
    warehouse = Warehouse(spark, args.jdbc_url, args.schema, _jdbc_properties(args))
    rules, checks = warehouse.read(args.rules), warehouse.read(args.checks)
    register_named_tables(rules, checks, warehouse.read(args.source).schema, warehouse.read)
    source = warehouse.stored_copy(args.source, args.split_column, args.slices)
    outputs = pipeline.Outputs(warehouse.output(args.passed_table), warehouse.output(args.quarantine_table),
                               warehouse.output(args.log_table))
    try:
        return pipeline.run(spark, source, rules, checks, outputs, key=args.key,
                            dedupe=args.dedupe, source_name=warehouse.name(args.source))
    finally:
        release(source)


def _qualify(schema: str, name: str) -> str:
    if tables.is_path(name):
        return name
    if tables.is_path(schema):
        return tables.table_path(schema, name)
    return f"{schema}.{name}"


def _output(schema: str, name: str) -> str:
    if tables.is_path(name) or tables.is_path(schema):
        return name if tables.is_path(name) else f"{schema.rstrip('/')}/{name}"
    return f"{schema}.{name}"


def run_cli(argv: list[str], spark: SparkSession | None = None) -> DataFrame:
    """Parse ``argv`` and run; returns the summary row, raising on error."""
    args = build_parser().parse_args(argv)
    spark = spark or tune(SparkSession.builder.appName("dqsieve")
                          .config("spark.ui.enabled", "false").getOrCreate())
    if args.jdbc_url:
        return _warehouse_run(spark, args)

    def read(name: str) -> DataFrame:
        return tables.read_table(spark, _qualify(args.schema, name))

    rules, checks, source = read(args.rules), read(args.checks), read(args.source)
    if tables.is_path(args.schema):
        register_named_tables(rules, checks, source.schema, lambda name: tables.read_named(spark, args.schema, name))
    else:
        spark.catalog.setCurrentDatabase(args.schema)
    outputs = pipeline.Outputs(
        passed_table=_output(args.schema, args.passed_table),
        quarantine_table=_output(args.schema, args.quarantine_table),
        log_table=_output(args.schema, args.log_table),
        fmt=args.format)
    return pipeline.run(spark, source, rules, checks, outputs,
                        key=args.key, dedupe=args.dedupe,
                        source_name=_qualify(args.schema, args.source))


def main(argv: list[str] | None = None) -> int:
    try:
        summary = run_cli(sys.argv[1:] if argv is None else argv)
        row = summary.first()
        print(f"batch_id={row.batch_id} passed={row.passed} quarantined={row.quarantined}")
        return 0
    except SystemExit as exc:
        # argparse exits for --help (0) and for usage errors.
        return 0 if exc.code in (None, 0) else 1
    except Exception as exc:
        print(f"dqsieve run failed: {exc}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
