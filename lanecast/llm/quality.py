"""Quality rules: repetition measures of each text, and lines that too many documents of a host share.

Everything here is built from DataFrame functions. A line counts as boilerplate when many
different documents of its host carry it. Copies of one text count as one document, however many
there are: otherwise all their lines would be frequent, and removing those would delete every copy
instead of all but one.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.llm.common import WORD_SPACE, shared_copy, whole_text

WINDOW = 8
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


class QualityLimits(NamedTuple):
    min_words: int = 20
    max_repeat_percent: int = 30
    #: A line is boilerplate in more different documents of a host than both of these allow.
    line_documents: int = 20
    line_share: float = 0.002
    #: Documents with the same longest line are copies if lines found elsewhere are more than this share of their words.
    copy_share: float = 0.9
    #: A document is depleted if boilerplate is more than this share of its lines' words.
    depleted_share: float = 0.5


def _occurrences(text: Column, characters: str) -> Column:
    """How often any of some one-byte characters occurs."""
    total = F.lit(0)
    for c in characters:
        total = total + F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit("")))
    return total


def _following(array: Column, by: int) -> Column:
    return F.slice(array, by + 1, F.greatest(F.size(array), F.lit(1)))


def _with_measures(rows: DataFrame) -> DataFrame:
    """Add the measures of column `__text`. Each step is a projection of its own, so nothing is computed twice."""
    text, words = F.col("__text"), F.col("__words")
    trimmed = F.btrim(text, F.lit(SPACES))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{WORD_SPACE}]"))
    rows = rows.withColumns(
        {
            "__words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
                F.split(trimmed, f"[{WORD_SPACE}]+")
            ),
            "__lines": lines,
        }
    )
    rows = rows.select(
        *(c for c in rows.columns if c not in ("__words", "__lines")),
        F.size(words).cast("long").alias("__n_words"),
        (F.char_length(text) - _occurrences(text, SPACES)).cast("long").alias("__word_chars"),
        _occurrences(text, SYMBOLS).cast("long").alias("__n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("__n_dup_lines"),
        F.transform(words, lambda w: F.xxhash64(w)).alias("__hashes"),
    )
    for by in (1, 2, 4):  # windows of 2, 4 and then 8 words
        rows = rows.withColumn(
            "__hashes", F.zip_with("__hashes", _following(F.col("__hashes"), by), lambda a, b: F.xxhash64(a, b))
        )
    whole = F.greatest(F.size("__hashes") - (WINDOW - 1), F.lit(0))
    rows = rows.withColumn("__hashes", F.slice("__hashes", 1, whole))
    repeats = F.size(F.array_distinct("__hashes")) < F.size("__hashes")
    # Windows sorted by hash stand beside their equals; only texts with a repeated window are sorted.
    rows = rows.withColumn(
        "__hashes",
        F.when(repeats, F.array_sort(F.transform("__hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    )
    sorted_windows = F.col("__hashes")
    twice = F.transform(
        sorted_windows,
        lambda w, i: F.when(
            (w["h"] == F.get(sorted_windows, i + 1)["h"]) | ((i > 0) & (w["h"] == F.get(sorted_windows, i - 1)["h"])),
            w["i"],
        ),
    )
    rows = rows.withColumn("__hashes", F.array_sort(F.filter(twice, lambda i: i.isNotNull())))
    steps = F.zip_with(
        "__hashes",
        _following(F.col("__hashes"), 1),
        lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)).cast("long"),
    )
    covered = F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)
    return rows.withColumn("__n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("__hashes")


def _line_keys(text: Column) -> Column:
    """A text's lines as numbers: 48 hash bits of the lower-case line with single spaces, 16 for its word count."""
    plain = F.lower(F.regexp_replace(text, "[\\x20\\t\\r\\f\\x0B]+", " "))

    def key(line: Column) -> Column:
        n_words = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1
        kept_bits = F.shiftleft(F.shiftright(F.xxhash64(line), 16), 16)
        return F.when(line == "", F.lit(None).cast("long")).otherwise(
            kept_bits.bitwiseOR(F.least(n_words, F.lit(65535)).cast("long"))
        )

    return F.transform(F.transform(F.split(plain, "\n"), lambda x: F.btrim(x)), key)


def _boilerplate(rows: DataFrame, limits: QualityLimits) -> DataFrame:
    """Per document with boilerplate: its line keys in `__found` and their share of its words in `__share`."""
    document = ["__id", "__text_hash"]
    lines = F.array_compact(F.array_distinct(_line_keys(F.col("__text"))))
    keyed = rows.select(*document, "__host", lines.alias("__keys"))
    n_words = F.aggregate("__keys", F.lit(0).cast("long"), lambda t, k: t + k.bitwiseAND(F.lit(65535)))
    keyed = keyed.withColumns({"__total": n_words, "__content": F.xxhash64(F.array_sort("__keys"))})
    lines = shared_copy(
        keyed.select(*document, "__host", "__total", "__content", F.explode("__keys").alias("__key")), "lines"
    )
    limit = F.greatest(F.lit(limits.line_documents), F.count_distinct("__content") * limits.line_share)
    per_host = lines.groupBy(F.col("__host").alias("__of")).agg(limit.alias("__limit"))
    # Counted with copies first: that is cheap, and leaves few lines to count without them.
    frequent = (
        lines.groupBy("__host", "__key")
        .agg(F.count("*").alias("__n"))
        .join(per_host, F.col("__host").eqNullSafe(F.col("__of")))
        .where(F.col("__n") > F.col("__limit"))
        .select("__of", F.col("__key").alias("__is"), "__limit")
    )
    same_line = F.col("__host").eqNullSafe(F.col("__of")) & (F.col("__key") == F.col("__is"))
    n_words = F.col("__key").bitwiseAND(F.lit(65535))
    found = shared_copy(lines.join(frequent, same_line).drop("__of", "__is"), "frequent-lines")
    contents = (
        found.select("__host", "__content", "__total", "__limit", "__key")
        .distinct()
        .groupBy("__host", "__content", "__total", "__limit")
        .agg(
            F.collect_list("__key").alias("__keys"),
            F.sum(n_words).alias("__frequent"),
            F.max(F.struct(n_words, "__key"))["__key"].alias("__longest"),
        )
    )
    copied = F.col("__frequent") > limits.copy_share * F.col("__total")
    boilerplate = (
        contents.withColumn("__content", F.when(copied, F.col("__longest")).otherwise(F.col("__content")))
        .select("__host", "__content", "__limit", F.explode("__keys").alias("__key"))
        .groupBy("__host", "__key", "__limit")
        .agg(F.count_distinct("__content").alias("__n"))
        .where(F.col("__n") > F.col("__limit"))
        .select(F.col("__host").alias("__of"), F.col("__key").alias("__is"))
    )
    return (
        found.join(boilerplate, same_line, "left_semi")
        .groupBy(*document)
        .agg(F.collect_list("__key").alias("__found"), (F.sum(n_words) / F.first("__total")).alias("__share"))
    )


def _renamed(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed({"__id": "__other_id", "__text_hash": "__other_hash"})


def _same_document() -> Column:
    return F.col("__id").eqNullSafe(F.col("__other_id")) & (F.col("__text_hash") == F.col("__other_hash"))


def quality_rules(
    docs: DataFrame,
    limits: QualityLimits = QualityLimits(),
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
    result: str = "quality",
) -> DataFrame:
    """Every row of `docs` with a struct column `result` (which replaces a column of that name).

    Its fields: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`,
    `base_failed` (too few words, or too many of them in repeated windows), `n_removed_lines`,
    `kept` (false for failed and depleted documents) and `text` (without boilerplate lines).

    A null text counts as empty and fails; null hosts form one host; repeated rows are judged
    alike and count as one document; an empty table stays empty.
    """
    rows = docs.select(
        F.struct(*(F.col(c) for c in docs.columns)).alias("__row"),
        F.col(doc_id).alias("__id"),
        F.col(host).alias("__host"),
        whole_text(text).alias("__text"),
    ).withColumn("__text_hash", F.xxhash64("__text"))
    # Stored, so that a filter on the result can't be pushed down into the measures and repeat their work.
    measures = shared_copy(_with_measures(rows.select("__id", "__text_hash", "__text")).drop("__text"), "measures")
    found = _boilerplate(rows.drop("__row"), limits)
    verdicts = measures.dropDuplicates(["__id", "__text_hash"]).join(_renamed(found), _same_document(), "left")
    verdicts = verdicts.drop("__other_id", "__other_hash")
    joined = rows.join(_renamed(verdicts), _same_document())
    n_words, repeated = F.col("__n_words"), F.col("__n_repeat_words")
    failed = (n_words < limits.min_words) | (100 * repeated > limits.max_repeat_percent * n_words)
    share = F.coalesce("__share", F.lit(0.0))
    depleted = (share > limits.depleted_share) | (n_words * (1 - share) < limits.min_words)
    numbered = F.arrays_zip(F.split("__text", "\n").alias("line"), _line_keys(F.col("__text")).alias("key"))
    other = F.filter(numbered, lambda x: x["key"].isNull() | ~F.array_contains("__found", x["key"]))
    rest = F.when(F.col("__found").isNull(), F.col("__text")).otherwise(
        F.array_join(F.transform(other, lambda x: x["line"]), "\n")
    )
    verdict = F.struct(
        n_words.alias("n_words"),
        F.col("__word_chars").alias("word_chars"),
        F.col("__n_symbols").alias("n_symbols"),
        F.col("__n_dup_lines").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
        failed.alias("base_failed"),
        F.coalesce(F.size("__found"), F.lit(0)).alias("n_removed_lines"),
        (~failed & ~depleted).alias("kept"),
        rest.alias("text"),
    )
    return joined.select(
        *(F.col("__row")[c].alias(c) for c in docs.columns if c != result), verdict.alias(result)
    )
