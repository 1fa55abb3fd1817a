"""Change all outputs of a run together.

The source rows are written once, divided into passed and quarantined ones, to
a *standby* folder beside the passed table, while readers still see the old
tables.  When everything is complete, one small journal file says so; from that
moment on the run counts.  The folders then change places by renaming, and the
audit rows, one file, move into the log.

A run can be stopped anywhere.  The next one first reads the journal: outputs
that were complete are put in place, all others stay as they were.  Nothing is
validated again.  The rows that a run replaces, or that a stopped run left
unfinished, are in the standby folder, which is then overwritten as empty.

Targets are folders, or catalog tables that are a plain folder of files, on one
file system that renames a folder in one step.  Only one run at a time may
write to the same outputs.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from dqsieve.sources.tables import is_path

HARD = "dqsieve_hard"
MARK, EMPTY = "_run-", "_empty"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro")


class Files:
    """Folders and small files in the storage that Spark reads."""

    def __init__(self, spark: SparkSession):
        self._jvm, self._gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _open(self, path: str):
        where = self._jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(self._conf), where

    def exists(self, path: str) -> bool:
        fs, where = self._open(path)
        return fs.exists(where)

    def names(self, path: str) -> list[str]:
        """Names in a folder; none if there is no such folder."""
        fs, where = self._open(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(where)) if fs.exists(where) else []

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder; the target must not exist."""
        fs, where = self._open(source)
        to = self._jvm.org.apache.hadoop.fs.Path(target)
        fs.mkdirs(to.getParent())
        if fs.exists(to) or not fs.rename(where, to):
            raise OSError(f"{source} cannot be renamed to {target}")

    def read(self, path: str) -> str | None:
        fs, where = self._open(path)
        if not fs.exists(where):
            return None
        stream = fs.open(where)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, path: str, text: str) -> None:
        """Write a small file in one step, in place of an earlier one."""
        draft = f"{path}.draft"
        fs, where = self._open(draft)
        stream = fs.create(where, True)
        stream.write(bytearray(text.encode()))
        stream.close()
        options = getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename")
        overwrite = self._gateway.new_array(options, 1)
        overwrite[0] = options.OVERWRITE
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(where.toUri(), self._conf)
        context.rename(where, self._jvm.org.apache.hadoop.fs.Path(path), overwrite)


def beside(path: str, kind: str) -> str:
    """A name next to ``path`` that readers of the folder above skip."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_{name}.{kind}"


def folder_of(spark: SparkSession, target, fmt: str, schema=None) -> str | None:
    """Folder that holds an output's files; None if it is no plain folder of files.

    With a ``schema``, a catalog table that is missing is made, without rows.
    """
    if fmt.lower() not in FILE_FORMATS or not isinstance(target, str):
        return None
    if is_path(target):
        return target.rstrip("/")
    if not spark.catalog.tableExists(target):
        if schema is None:
            return None
        spark.createDataFrame([], schema).write.format(fmt).saveAsTable(target)
    facts = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {target}").collect()}
    plain = facts.get("Provider", "").lower() == fmt.lower() and "# Partition Information" not in facts and "Bucket Columns" not in facts
    return facts.get("Location") if plain else None


class Publication:
    """The outputs of one run, on their way.

    Call ``replace``, then ``append`` if there are audit rows, then ``publish``.
    """

    def __init__(self, spark: SparkSession, passed: str, quarantine: str, log: str, fmt: str = "parquet",
                 log_fmt: str | None = None):
        self.spark, self.fmt, self.log_fmt = spark, fmt, log_fmt or fmt
        self.replaced, self.log = [passed, quarantine], log
        self.journal, self.standby, self.new_log = beside(passed, "journal"), beside(passed, "standby"), beside(log, "standby")
        self.files, self.token, self.log_file = Files(spark), uuid.uuid4().hex, None
        # Where the new tables wait, and where the old ones go.
        self.parts = [f"{self.standby}/{HARD}={value}" for value in ("false", "true")]

    def replace(self, rows: DataFrame) -> None:
        """Write the rows of both tables; the boolean column ``dqsieve_hard`` tells them apart and is left out."""
        conf = self.spark.conf
        before = conf.get(OPEN_FILES)
        conf.set(OPEN_FILES, "2")  # one open file for each table, so that rows need no sorting
        try:
            rows.write.format(self.fmt).partitionBy(HARD).mode("overwrite").save(self.standby)
        finally:
            conf.set(OPEN_FILES, before)
        for part in self.parts:
            if not self.files.exists(part):  # no such rows
                self.spark.createDataFrame([], rows.drop(HARD).schema).write.format(self.fmt).save(part)
            self.files.write(f"{part}/{MARK}{self.token}", "")

    def append(self, rows: DataFrame) -> None:
        """Write the audit rows, which must have the log's columns."""
        rows.coalesce(1).write.format(self.log_fmt).mode("overwrite").save(self.new_log)
        self.log_file, = (n for n in self.files.names(self.new_log) if n.startswith("part-"))

    def publish(self) -> None:
        """Let the new outputs take effect."""
        entry = {"token": self.token, "replaced": self.replaced, "log": self.log, "log_file": self.log_file, "done": False}
        self.files.write(self.journal, json.dumps(entry))
        self._finish(entry)

    def recover(self) -> bool:
        """Put outputs in place that a stopped run had completed; tells whether there were any."""
        entry = json.loads(self.files.read(self.journal) or '{"done": true}')
        if not entry["done"]:
            if (entry["replaced"], entry["log"]) != (self.replaced, self.log):
                raise OSError(f"a stopped run wrote to {entry['replaced']} and {entry['log']}: recover those outputs first")
            self._finish(entry)
            return True
        self._clear()
        return False

    def _finish(self, entry: dict) -> None:
        mark, log_file = MARK + entry["token"], entry["log_file"]
        for target, part in zip(self.replaced, self.parts, strict=True):
            retired = beside(target, "retired")
            if mark not in self.files.names(target):
                if self.files.exists(target):
                    self.files.move(target, retired)
                self.files.move(part, target)
            if self.files.exists(retired):
                self.files.move(retired, part)
        if log_file and log_file not in self.files.names(self.log):
            self.files.move(f"{self.new_log}/{log_file}", f"{self.log}/{log_file}")
        self.files.write(self.journal, json.dumps(entry | {"done": True}))
        self._clear()
        for path in (*self.replaced, self.log):
            self.spark.catalog.refreshByPath(path)

    def _clear(self) -> None:
        """Overwrite standby folders that hold anything with an empty table."""
        for standby in (self.standby, self.new_log):
            names = self.files.names(standby)
            if names and EMPTY not in names:
                self.spark.range(0).write.mode("overwrite").parquet(standby)
                self.files.write(f"{standby}/{EMPTY}", "")
