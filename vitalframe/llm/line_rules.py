"""Quality rules on words and lines, in built-in functions only.

Besides counts within each text, lines are counted across the documents of a host. A line that too
many of them share is boilerplate, such as a menu or a footer, and is removed. A document that has
little else is rejected.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.staging import stored, workspace
from vitalframe.llm.texts import collapse_whitespace, text_or_empty, expand_struct
from vitalframe.operators.skew import adaptive_skew_join

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class QualityThresholds:
    """Boilerplate exceeds ``max_line_documents`` and one of the other two line limits.

    ``max_line_texts`` holds in a host of any size. It counts exact copies once, so that a few
    copies of one page don't make all its lines boilerplate. ``max_line_share`` counts every copy.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 10
    max_line_share: float = 0.01
    min_kept_percent: int = 30
    max_line_texts: int = 10


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Every row with its counts, its text without boilerplate, and a verdict.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (repeats of an earlier line) and
      ``n_repeat_words`` (words in five-word windows that occur twice) describe the original text.
      ``base_failed`` is true if it has too few words or too many repeated ones.
    - ``clean_text`` lacks the ``n_removed_lines`` boilerplate lines and has ``n_kept_words``. Lines
      are compared without regard to case, digits or spacing. Blank lines always stay.
    - ``kept`` is false if the base failed, or if too few words or too small a share of them remain.

    A null text has no words, fails and stays null. Null hosts are one host together. Repeated rows
    count as one document and get the same answer; a null ``doc_id`` is an id like any other.
    """
    key = f"key_{uuid.uuid4().hex}"
    found = f"found_{uuid.uuid4().hex}"
    document = F.struct("doc_id", F.xxhash64(host, "text").alias("row_hash"))
    texts = docs.select(
        document.alias("document"), F.xxhash64(host).alias("host"), "text"
    )
    boilerplate = _find_boilerplate_lines(
        texts.select("document.*", "host", "text"), limits
    ).select(
        F.struct("doc_id", "row_hash").alias(key),
        F.struct("lines", "removed_words").alias(found),
    )
    n_words = F.col("n_words")
    lines = F.col(found)["lines"]
    n_kept = n_words - F.coalesce(F.col(found)["removed_words"], F.lit(0))
    repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | repetitive
    depleted = (n_kept < limits.min_words) | (
        100 * n_kept < limits.min_kept_percent * n_words
    )
    verdicts = {
        "base_failed": base_failed,
        "clean_text": _remove_lines(F.col("text"), lines),
        "n_removed_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
        "n_kept_words": n_kept,
        "kept": ~base_failed & ~depleted,
    }
    # The counts are taken before the join, so texts are only shuffled if the caller reads them.
    return (
        expand_struct(docs.withColumn(key, document), text_counts(text_or_empty()))
        .join(boilerplate.hint("shuffle_hash"), key, "left")
        .withColumns(verdicts)
        .drop(key, found)
    )


def text_counts(text: Column) -> Column:
    """A struct of the five counts that need only the text itself."""

    def counts(joined: Column, words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(joined) - F.greatest(F.size(words) - 1, F.lit(0)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    def with_words(joined: Column) -> Column:
        words = F.array_remove(F.split(joined, " "), "")
        lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(_NON_WHITESPACE_PATTERN)
        )
        return _evaluate_once(
            words,
            lambda words: _evaluate_once(
                lines, lambda lines: counts(joined, words, lines)
            ),
        )

    return _evaluate_once(F.trim(collapse_whitespace(text)), with_words)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` a single time. Inside a lambda it would be evaluated for every element."""
    return F.transform(F.array(value), use)[0]


def _count_repeated_words(words: Column) -> Column:
    """The words in windows that occur twice. Sorting brings equal windows together."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def window(start: Column) -> list[Column]:
        return [words[start + place] for place in range(REPEAT_WINDOW)]

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(each: Column, at: Column) -> Column:
            neighbours = (F.get(ordered, at + step)["words"] for step in (-1, 1))
            return each["words"].isin(*neighbours)

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(ascending: Column) -> Column:
        own = F.transform(
            ascending,
            lambda start, at: F.least(
                F.get(ascending, at + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(own, F.lit(0), lambda total, more: total + more)

    hashes = F.transform(starts, lambda start: F.xxhash64(*window(start)))
    windows = F.transform(
        starts,
        lambda at: F.struct(
            F.concat_ws(" ", *window(at)).alias("words"), at.alias("start")
        ),
    )
    # Distinct hashes prove that no window repeats, which spares most texts the sort.
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            _evaluate_once(
                _evaluate_once(F.sort_array(windows), repeated_starts), covered
            )
        )
    )


def _find_boilerplate_lines(rows: DataFrame, limits: QualityThresholds) -> DataFrame:
    """The numbers of each document's boilerplate ``lines``, and the ``removed_words`` in them."""
    document = ["doc_id", "row_hash"]
    joined = F.col("joined")
    normalised = F.regexp_replace(F.lower(joined), "[0-9]+", "0")
    n_words = F.octet_length(joined) - F.octet_length(F.replace(joined, F.lit(" "))) + 1
    with workspace(rows.sparkSession) as stage:
        lines = stage(
            rows.select(*document, "host", F.posexplode(F.split(text_or_empty(), "\n")))
            .withColumn("joined", F.trim(collapse_whitespace(F.col("col"))))
            .select(
                *document,
                "host",
                F.col("pos").alias("number"),
                F.when(joined != "", F.xxhash64(normalised)).alias("line"),
                n_words.alias("n_words"),
            )
        )
        hosts = (
            lines.filter(F.col("number") == 0)
            .groupBy("host")
            .agg(F.count_distinct(F.struct(*document)).alias("host_documents"))
        )
        worded = lines.filter(F.col("line").isNotNull())
        common = (
            worded.groupBy("host", "line")
            .agg(
                F.count_distinct(F.struct(*document)).alias("documents"),
                F.count_distinct("row_hash").alias("texts"),
            )
            .filter(F.col("documents") > limits.max_line_documents)
        )
        frequent = adaptive_skew_join(common, hosts, ["host"]).filter(
            (F.col("texts") > limits.max_line_texts)
            | (F.col("documents") > limits.max_line_share * F.col("host_documents"))
        )
        removed = (
            adaptive_skew_join(
                worded, stage(frequent.select("host", "line")), ["host", "line"]
            )
            .select(*document, "number", "n_words")
            .distinct()
            .groupBy(*document)
            .agg(
                F.collect_list("number").alias("lines"),
                F.sum("n_words").alias("removed_words"),
            )
        )
        return stored(removed, "boilerplate-lines")


def _remove_lines(text: Column, numbers: Column) -> Column:
    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(F.transform(kept, lambda number: lines[number]), "\n")

    return F.when(numbers.isNull(), text).otherwise(
        _evaluate_once(F.split(text, "\n"), rest)
    )
