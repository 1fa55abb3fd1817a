"""Drop lines that repeat across documents, with DataFrame functions only.

Lines are exploded, normalised and hashed; a hash found in two or more
documents keeps its lines only in the document with the smallest id.  Counting
is pre-aggregated per hash, so a line held by every document costs one row per
task.  Only hashes, ids and positions of droppable lines are grouped; each
text is shuffled once, to meet the positions that it loses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqsieve.session import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line):
    """What makes two lines equal: no white space at the ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def drop_repeated_lines(documents: DataFrame, min_chars: int = 10, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """``documents`` with repeated lines removed from the text, and the long columns ``n_lines`` and ``n_dropped``.

    A line whose key has at least ``min_chars`` characters and occurs in more
    than one document stays only in the document with the smallest id (there,
    all its repeats stay).  Other lines keep their order and are joined by a
    newline.  A null text is one empty line.  Rows with a null id pass
    unchanged and count for no other document; rows with equal ids are one
    document.  Input columns named ``n_lines`` or ``n_dropped`` are replaced.
    An empty table gives an empty result.
    """
    doc, text = F.col(id_column), F.coalesce(F.col(text_column), F.lit(""))
    lines = documents.where(doc.isNotNull()).select(
        doc.alias("doc"), F.xxhash64(text).alias("version"), F.posexplode(F.split(text, "\n", -1)).alias("pos", "line"))
    keys = lines.withColumn("key", line_key(F.col("line"))).where(F.char_length("key") >= min_chars).select(
        "doc", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), F.col("key")).alias("h2"))
    shared = keys.groupBy("h1", "h2").agg(F.min("doc").alias("keeper"), F.max("doc").alias("last")) \
        .where(F.col("keeper") < F.col("last")).select("h1", "h2", "keeper")
    shared = materialize(shared, "shared-lines")  # a table of its own lets Spark split the join at a hot line
    lost = keys.join(shared, ["h1", "h2"]).where(F.col("doc") > F.col("keeper")) \
        .groupBy("doc", "version").agg(F.collect_set("pos").alias("lost"))

    others = [c for c in documents.columns if c not in (text_column, "n_lines", "n_dropped")]
    rows = documents.select(
        F.struct(*[F.col(c) for c in others]).alias("row"), doc.alias("doc"), F.xxhash64(text).alias("version"),
        F.split(text, "\n", -1).alias("lines"))
    joined = rows.join(lost, ["doc", "version"], "left")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("lost")),
                       lambda i: F.col("lines")[i])
    whole = F.array_join(F.when(F.col("lost").isNull(), F.col("lines")).otherwise(kept), "\n")
    return joined.select(
        *[whole.alias(c) if c == text_column else F.col("row")[c].alias(c)
          for c in documents.columns if c not in ("n_lines", "n_dropped")],
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("lost"), F.lit(0)).cast("long").alias("n_dropped"))
