"""Reply trees from quoted text.

A reply repeats what it answers in lines that start with `>`, one sign for each level. With one
level taken off, the quotation of a whole message is that message again, so equal hashes find the
original. Shorter quotations are found by the passage with what it quotes directly, by the
passage's own text or by single long lines. If a text was sent repeatedly, the latest message counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARKS = r"^(?:[ \t]?>)+[ \t]?"
#: A single quoted line identifies its original only from this length on.
LINE_CHARACTERS = 40


def _lines(text: Column) -> Column:
    """A text's lines that aren't blank, each with its quote level and its content, and the line as written."""

    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, MARKS, 0)
        content = F.lower(F.regexp_replace(F.btrim(F.regexp_replace(line, MARKS, "")), r"\s+", " "))
        return F.struct(F.regexp_count(marks, F.lit(">")).alias("level"), content.alias("content"), line.alias("line"))

    return F.transform(F.split(text, "\r?\n"), parse)


def _keys(lines: str, level: int) -> Column:
    """What identifies the passage at `level`, best first.

    That is the passage with all it quotes, with the next level only, on its own, and its long lines.
    """
    filled = F.filter(lines, lambda x: (x["level"] >= level) & (x["content"] != ""))
    own = F.transform(F.filter(filled, lambda x: x["level"] == level), lambda x: x["content"])

    def with_levels(lines: Column) -> Column:
        return F.transform(lines, lambda x: F.concat_ws(" ", x["level"] - level, x["content"]))

    whole, nearest = with_levels(filled), with_levels(F.filter(filled, lambda x: x["level"] <= level + 1))

    def key(rank: int, value: Column) -> Column:
        return F.struct(F.lit(rank).alias("rank"), F.xxhash64(value).alias("hash"))

    long_lines = F.filter(own, lambda x: F.length(x) >= LINE_CHARACTERS)
    passages = F.array(key(0, whole), key(1, nearest), key(2, own))
    found = F.concat(passages, F.transform(F.array_distinct(long_lines), lambda x: key(3, x)))
    return F.when(F.size(own) > 0, found).otherwise(F.filter(found, lambda x: F.lit(False)))


def link_quotations(
    messages: DataFrame, message_id: str = "message_id", sent: str = "sent", text: str = "text", scope: str = "mailbox"
) -> DataFrame:
    """Every message with the one it answers, its conversation and its text without quotations.

    Returns the id column, `parent_id`, `conversation_id` (the id of the first message),
    `reply_depth`, and `text`. Sorted by conversation and depth the messages are in reply order.
    A quotation links to the latest message of the same `scope` that holds it and came before
    the reply; the outermost quotation counts. Unknown quotations are removed without a link.

    Rows with the same id are one message (the earliest, then the least text). A null text is
    empty; a null scope is a scope of its own; rows without an id stand alone, with a null
    conversation. An empty table stays empty.
    """
    rows = messages.select(
        F.col(message_id).alias("id"),
        F.col(scope).alias("scope"),
        F.col(sent).alias("sent"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    single = rows.where("id IS NOT NULL").groupBy("id").agg(F.min(F.struct("sent", "text", "scope")).alias("row"))
    parsed = single.select("id", "row.scope", "row.sent", F.col("row.text").alias("text")).withColumn(
        "lines", _lines(F.col("text"))
    )
    place = F.struct("sent", "id").alias("place")

    def passages(level: int) -> Column:
        return F.transform(_keys("lines", level), lambda x: F.struct(x.alias("key"), F.lit(level == 0).alias("held")))

    found = parsed.select("id", "scope", place, F.explode(F.concat(passages(0), passages(1))).alias("found"))
    # A message's quotations stand before its own passages, so it never answers itself.
    before = Window.partitionBy("scope", "key").orderBy("place", "held").rowsBetween(Window.unboundedPreceding, 0)
    parents = (
        found.select("id", "scope", "place", "found.*")
        .withColumn("original", F.last(F.when(F.col("held"), F.col("place")), ignorenulls=True).over(before))
        .where(~F.col("held") & F.col("original").isNotNull())
        .groupBy("id")
        .agg(F.max_by("original.id", F.struct(-F.col("key.rank"), "original")).alias("parent_id"))
    )
    linked = parsed.select("id").join(parents, "id", "left").checkpoint()
    tree = _roots(linked)
    answered = linked.join(tree, "id").join(parsed.select("id", _own_text(F.col("lines")).alias("text")), "id")
    alone = rows.where("id IS NULL").select(
        "id",
        F.col("id").alias("parent_id"),
        F.col("id").alias("conversation_id"),
        F.lit(0).cast("long").alias("reply_depth"),
        _own_text(_lines(F.col("text"))).alias("text"),
    )
    return (
        answered.select("id", "parent_id", "conversation_id", "reply_depth", "text")
        .union(alone)
        .withColumnRenamed("id", message_id)
    )


def _own_text(lines: Column) -> Column:
    """The lines outside quotations, as written."""
    return F.btrim(
        F.array_join(F.transform(F.filter(lines, lambda x: x["level"] == 0), lambda x: x["line"]), "\n"), F.lit(" \t\r\n")
    )


def _roots(linked: DataFrame) -> DataFrame:
    """Each message's first ancestor and its distance, found in jumps that double in length.

    Messages that have reached their first ancestor take no part in later jumps.
    """
    start = linked.select("id", F.coalesce("parent_id", "id").alias("up"), F.col("parent_id").isNotNull().alias("reply"))
    arrived = start.where("NOT reply").select("id", "up", F.lit(0).cast("long").alias("depth"))
    moving = start.where("reply").select("id", "up", F.lit(1).cast("long").alias("depth"))
    while not moving.isEmpty():
        above = arrived.union(moving).select(
            F.col("id").alias("up"), F.col("up").alias("top"), F.col("depth").alias("more")
        )
        moved = (
            moving.join(above, "up")
            .select("id", F.col("top").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), "more")
            .checkpoint()
        )
        arrived = arrived.union(moved.where("more = 0").drop("more"))
        moving = moved.where("more > 0").drop("more")
    return arrived.select("id", F.col("up").alias("conversation_id"), F.col("depth").alias("reply_depth"))
