"""Catalogue attributes for loan notices, pre-aggregated per item and per bib.

Each catalogue input is first filtered to the records that the loans reference, and is shuffled at
most once, by its id. Duplicate attribute values are counted in ``repeats`` to avoid join fan-out.
Loans are then joined to each of these small results in a single lookup that tolerates hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebell import codes
from duebell.functions.values import null_to_zero
from duebell.operators import joins, relations
from duebell.sources.tables import Tables

MULTIPLICITY_COLUMN = "repeats"


def distinct_join_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of ``key``, replacing null with 0.

    With a nullable key, Spark would push down a null filter and stop reusing the shuffles of ``df``.
    """
    return df.select(null_to_zero(key).alias(key)).distinct()


def item_barcode_counts(items: DataFrame, tables: Tables) -> DataFrame:
    """Each ``bib_id`` and ``item_barcode`` of some copies, with ``repeats``.

    A copy without a link or without a barcode has no row.
    """
    link_counts = (
        joins.join_all_bibs(items, tables).groupBy("item_id", "bib_id").count()
    )
    barcode_groups = joins.join_barcode_field(items, tables).groupBy(
        "item_id", "item_barcode"
    )
    joined_df = link_counts.join(
        barcode_groups.agg(F.count("*").alias(MULTIPLICITY_COLUMN)), "item_id"
    )
    return joined_df.withColumn(
        MULTIPLICITY_COLUMN, F.col(MULTIPLICITY_COLUMN) * F.col("count")
    ).drop("count")


def bib_title_counts(bibs: DataFrame, tables: Tables) -> DataFrame:
    """Return each untrimmed ``title`` of ``bibs`` (null if none), with its count in ``repeats``.

    A feed cross-joins a bib's MARC titles with its plain titles, and uses the plain title only
    where the MARC title is null. The multiplicity of each kind of title can therefore be derived
    from the count of the other kind, without performing the join.
    """
    marc_titles = relations.subfields(tables, codes.TITLE, "title").withColumn(
        "is_marc", F.lit(True)
    )
    plain_titles = relations.plain_titles(tables).withColumn("is_marc", F.lit(False))
    titles = bibs.join(marc_titles.union(plain_titles), "bib_id", "left")
    is_marc, count = F.col("is_marc"), F.col("count")

    def count_per_bib(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0)).over(
            Window.partitionBy("bib_id")
        )

    is_null_marc_title = is_marc & F.col("title").isNull()
    fan_out = (
        F.when(count_per_bib(is_marc) * count_per_bib(~is_marc) == 0, 1)
        .when(is_null_marc_title, 0)
        .when(is_marc, count_per_bib(~is_marc))
        .otherwise(count_per_bib(is_null_marc_title))
    )
    return (
        titles.groupBy("bib_id", "is_marc", "title")
        .count()
        .select("bib_id", "title", (count * fan_out).alias(MULTIPLICITY_COLUMN))
        .filter(F.col(MULTIPLICITY_COLUMN) > 0)
    )
