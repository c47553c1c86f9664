"""How text filters interact: what each removes at every place of every order, and its fair share of all removals.

A document is known by the set of filters that it fails. Counting documents per set is the only pass over
the texts; from these few counts follows what any coalition of filters removes, with orders and shares
after it. The shares are Shapley values: the average removals of a filter over all orders.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations, permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import load_table, materialize

STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a non-null text fails a filter: A too short, B repetitive, C too many capitals, D symbols."""
    spaced = F.translate(text, "\t\n\x0b\x0c\r", " " * 5)
    words = F.array_remove(F.split(spaced, " "), "")
    capitals = F.length(text) - F.length(F.translate(text, string.ascii_uppercase, ""))
    return {"A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 3 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def failed_sets(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                part_col: str = "lang") -> DataFrame:
    """Count documents by part and by the set of filters A to E that they fail.

    E is failed by a text that a smaller id has too, anywhere in the table. Returns ``part, failed, docs, good, toxic``;
    bit i of ``failed`` is the i-th filter, and good and toxic count documents with such a label. Null texts count as
    empty and null parts as the part ''. A row without id is no copy and makes none. Repeated rows count each time; they have
    the same id, so that alone doesn't make them copies. Several labels of one id count as one that has all their marks.
    An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    marks = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("text")).values())), F.lit(0))
    rows = materialize(rows.select("id", "part", marks.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest")), "filter-marks")

    # One row for each distinct text, so that a text with very many copies meets only its first one.
    first = rows.groupBy("digest").agg(F.min("id").alias("id")).where("id is not null").withColumn("first", F.lit(True))
    label = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.when(F.col("first").isNull() & F.col("id").isNotNull(), 1 << 4).otherwise(0)
    return (rows.join(first, ["id", "digest"], "left").join(label, "id", "left")
            .groupBy("part", (F.col("failed") + copy).alias("failed"))
            .agg(F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))


def coalition_removals(counts: Mapping[int, int], filters: int) -> list[int]:
    """For every coalition, as bits, how many documents fail any of its filters."""
    return [sum(n for failed, n in counts.items() if failed & coalition) for coalition in range(1 << filters)]


def solve(matrix: Sequence[Sequence[Fraction]], right: Sequence[Fraction]) -> list[Fraction]:
    """Solve a regular system of linear equations exactly."""
    rows = [[*row, value] for row, value in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next(k for k in range(i, len(rows)) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(len(rows)):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i])]
    return [row[-1] for row in rows]


def shapley_values(removed: Sequence[int], filters: int) -> list[Fraction]:
    """Each filter's average removals over all orders.

    They are the sums over filters that come closest to what the coalitions remove, in weighted least squares, while
    all together meet the removals of all filters. A multiplier for that constraint joins the normal equations.
    """
    matrix = [[Fraction(0)] * (filters + 1) for _ in range(filters + 1)]
    right = [Fraction(0)] * filters + [Fraction(removed[-1])]
    for size in range(1, filters):
        weight = Fraction(filters - 1, comb(filters, size) * size * (filters - size))
        for members in combinations(range(filters), size):
            for i in members:
                right[i] += weight * removed[sum(1 << k for k in members)]
                for k in members:
                    matrix[i][k] += weight
    for i in range(filters):
        matrix[i][filters] = matrix[filters][i] = Fraction(1)
    return solve(matrix, right)[:filters]


def audit(sets: DataFrame, names: str = "ABCDE") -> DataFrame:
    """One row for each part, order of the filters and step, from the counts of ``failed_sets``.

    ``kept`` is left after the step and ``removed`` goes in it; ``redundant`` documents fail its filter but went earlier;
    ``unique_fails`` fail no other. ``shapley`` sums the filter's removals over all orders. A part has at
    most one count for each set of filters, so it fits a task however many documents it has.
    """
    everything, orders = (1 << len(names)) - 1, list(permutations(range(len(names))))

    def steps(part: pd.DataFrame) -> pd.DataFrame:
        removed, good, toxic = (coalition_removals(dict(zip(part["failed"].tolist(), part[c].tolist())), len(names)) for c in ("docs", "good", "toxic"))
        total = int(part["docs"].sum())
        shares = [int(value * factorial(len(names))) for value in shapley_values(removed, len(names))]
        rows = []
        for order in orders:
            before = 0
            for step, i in enumerate(order, 1):
                after = before | 1 << i
                gone = removed[after] - removed[before]
                rows.append((part["part"].iloc[0], "".join(names[k] for k in order), step, total - removed[after], gone, removed[1 << i] - gone,
                             removed[everything] - removed[everything ^ 1 << i], good[after] - good[before], toxic[after] - toxic[before], shares[i]))
                before = after
        return pd.DataFrame(rows, columns=[c.split()[0] for c in STEPS.split(", ")])

    return sets.groupBy("part").applyInPandas(steps, STEPS)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removals of five filters in each of their 120 orders, for each language of the documents."""
    return audit(failed_sets(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")))
