"""Frequent itemset mining over crash circumstances, with the fatality lift of each itemset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.functions import predicates as P
from wreckoner.functions.sql import string_array_sql
from wreckoner.operators.frames import union_by_name
from wreckoner.operators.itemsets import frequent_itemsets

# Columns that describe a crash, mapped to the prefixes used for their labels in a pattern.
UNIT_CIRCUMSTANCES = {"veh_body_styl_id": "body", "contrib_factr_id": "factor"}
PERSON_CIRCUMSTANCES = {
    "prsn_airbag_id": "airbag",
    "prsn_rest_id": "restraint",
    "prsn_alc_rslt_id": "alcohol",
}
_CIRCUMSTANCES = {**UNIT_CIRCUMSTANCES, **PERSON_CIRCUMSTANCES}

# A (column, label) pair.
Item = tuple[str, str]


def mine_frequent_itemsets(
    persons: DataFrame,
    units: DataFrame,
    min_crashes: int = 10,
    support_divisor: int = 100,
) -> DataFrame:
    """Find all sets of crash circumstances that meet the minimum support.

    An itemset must occur in at least ``min_crashes`` crashes and in at least
    ``1 / support_divisor`` of all crashes. A circumstance is a known label on any row of the crash,
    formatted like ``body=VAN``. ``lift`` is the share of the pattern's crashes that were fatal,
    divided by that share among all crashes.
    """
    circumstances = union_by_name(
        [
            units.select("crash_id", *UNIT_CIRCUMSTANCES),
            persons.select(
                "crash_id", *PERSON_CIRCUMSTANCES, P.is_killed().alias("fatal")
            ),
        ]
    ).where("crash_id IS NOT NULL")

    crashes = circumstances.groupBy("crash_id").agg(F.expr("bool_or(fatal) AS fatal"))
    n_crashes, n_fatal = crashes.selectExpr("count(*)", "count_if(fatal)").first()
    min_support = max(min_crashes, -(-n_crashes // support_divisor))

    items = _candidates(circumstances, min_support)
    names = string_array_sql(
        f"{_CIRCUMSTANCES[column]}={label}" for column, label in items
    )
    itemsets = frequent_itemsets(
        _build_baskets(circumstances, items), ["n_crashes", "n_fatal"], min_support
    )
    return itemsets.selectExpr(
        f"array_join(sort_array(transform(itemset, index -> {names}[index])), '|') AS pattern",
        "size(itemset) AS n_items",
        "n_crashes",
        "n_fatal",
        f"try_divide(n_fatal / n_crashes, try_divide({n_fatal}, {n_crashes})) AS lift",
    )


def _candidates(circumstances: DataFrame, min_support: int) -> list[Item]:
    """Return the items with at least ``min_support`` rows, in ascending order of frequency.

    Each column yields at most rows / ``min_support`` items. Sorting the rarest first leaves the
    frequent items in the basket suffixes, where they merge best.
    """
    labels = circumstances.unpivot([], list(_CIRCUMSTANCES), "column", "label")
    counts = labels.groupBy("column", "label").agg(F.count("*").alias("n"))
    frequent = counts.where(P.is_known("label")).where(f"n >= {min_support}")
    return [
        row[1:] for row in sorted(frequent.select("n", "column", "label").collect())
    ]


def _build_baskets(circumstances: DataFrame, items: list[Item]) -> DataFrame:
    """Build the distinct baskets of indexes into ``items``, with crash and fatal crash counts.

    Each basket is aggregated as a bitmap, so its size is independent of the crash's row count.
    """

    def item_index_sql(column: str) -> str:
        label_to_index = {
            label: index for index, (col, label) in enumerate(items) if col == column
        }
        indexes = ", ".join(["int(NULL)", *map(str, label_to_index.values())])
        return f"get(array({indexes}), int(array_position({string_array_sql(label_to_index)}, {column}))) {column}"

    def bitmap_word_sql(word_idx: int) -> str:
        bits = (
            f"if({c} DIV 64 = {word_idx}, shiftleft(1L, {c} % 64), 0)"
            for c in _CIRCUMSTANCES
        )
        return f"bit_or({' | '.join(bits)})"

    bitmap = ", ".join(
        bitmap_word_sql(word_idx) for word_idx in range(len(items) // 64 + 1)
    )
    is_set = "index -> getbit(bitmap[index DIV 64], index % 64) = 1"
    return (
        circumstances.selectExpr(
            "crash_id", "fatal", *map(item_index_sql, _CIRCUMSTANCES)
        )
        .groupBy("crash_id")
        .agg(F.expr(f"array({bitmap}) AS bitmap"), F.expr("bool_or(fatal) AS fatal"))
        .groupBy("bitmap")
        .agg(F.expr("count(*) AS n_crashes"), F.expr("count_if(fatal) AS n_fatal"))
        .withColumn("items", F.expr(f"filter(sequence(0, {len(items)}), {is_set})"))
    )
