"""Reports that group patrons and titles into connected components by shared attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell import codes
from duebell.functions.phones import national_digits, classify_phone_number
from duebell.functions.text import ascii_digits, normalize_match_key
from duebell.operators import joins, relations
from duebell.operators.components import (
    connected_components,
    star_edges,
    with_component_totals,
    with_component_id,
)
from duebell.operators.filters import filter_present
from duebell.operators.skew import top_n_per_group, lookup
from duebell.sources.tables import Source, open_tables
from duebell.storage.scratch import materialize, materialize_with_count

# A record whose title and author counts both exceed this limit is treated as a catch-all.
MAX_NAMES_TO_COMBINE = 64


def shared_phone_households(spark: SparkSession, source: Source) -> DataFrame:
    """Group patrons into households linked transitively by shared phone numbers."""
    tables = open_tables(spark, source)
    cards = relations.patron_cards(tables)
    phones = lookup(
        _filter_valid_phones(relations.patron_phones(tables), "phone_number"),
        cards,
        "patron_id",
    )
    text_fields = _filter_valid_phones(
        relations.patron_fields(tables, codes.TEXT_NUMBER_FIELD), "field_content"
    )

    # Cards with the same record number share their text numbers. Use the minimum patron_id as
    # their representative to avoid a many-to-many join between cards and numbers.
    representatives = cards.groupBy("record_num").agg(
        F.min("patron_id").alias("patron_id")
    )
    text_numbers = lookup(text_fields, representatives, "record_num").select(
        "patron_id", "number", "record_num"
    )
    numbers = materialize(
        text_numbers.union(phones.selectExpr("patron_id", "number", "NULL"))
    )
    text_records = numbers.selectExpr("record_num", "patron_id AS a").distinct()
    same_record_edges = lookup(cards, text_records, "record_num").selectExpr(
        "a", "patron_id AS b"
    )

    components = connected_components(
        star_edges(numbers, "patron_id", "number").union(same_record_edges)
    )
    return with_component_totals(
        with_component_id(cards.select("patron_id"), components, "patron_id"),
        F.min("patron_id").alias("household_id"),
        F.count("*").alias("members"),
    ).select("patron_id", "household_id", "members")


def bound_volume_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group titles that share physical copies and therefore have competing holds."""
    tables = open_tables(spark, source)
    links = filter_present(relations.bib_item_links(tables), "bib_id", "item_id")
    components = connected_components(star_edges(links, "bib_id", "item_id"))
    # All titles of a copy are in one group, so assign it to the minimum bib_id to count it once.
    copies = links.groupBy("item_id").agg(F.min("bib_id").alias("bib_id"))
    bibs = joins.join_count(
        links.select("bib_id").distinct(), copies, "bib_id", "copies"
    )
    return with_component_totals(
        materialize(
            with_component_id(joins.join_bib_holds(bibs, tables), components, "bib_id")
        ),
        F.min("bib_id").alias("group_id"),
        F.count("*").alias("group_bibs"),
        F.sum("copies").alias("group_copies"),
        F.sum("holds_on_bib").alias("group_holds"),
    ).select("bib_id", "group_id", "group_bibs", "group_copies", "group_holds")


def duplicate_bib_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group duplicate bib records, which split the hold queue for a single work.

    Two records match if they share a standard number, or both a title and an author.
    """
    tables = open_tables(spark, source)
    is_number, is_title, is_author = map(
        relations.is_subfield, (codes.STANDARD_NUMBER, codes.TITLE, codes.AUTHOR)
    )
    kind = F.when(is_number, "number").when(is_title, "title").otherwise("author")
    match_key = F.when(is_number, ascii_digits("content")).otherwise(
        normalize_match_key("content")
    )
    match_keys = materialize(
        filter_present(tables["subfield"], "record_id", "content")
        .filter(is_number | is_title | is_author)
        .select(
            F.col("record_id").alias("bib_id"),
            kind.alias("kind"),
            match_key.alias("value"),
        )
    )
    standard_numbers = match_keys.filter(
        "kind = 'number' AND length(value) IN (10, 13)"
    )
    names = match_keys.filter("kind <> 'number' AND value <> ''").selectExpr(
        "bib_id", "kind = 'title' AS is_title", "kind || ' ' || value AS name"
    )
    edges = star_edges(standard_numbers, "bib_id", "value").union(
        _same_work_edges(names)
    )

    components = connected_components(edges).withColumnRenamed("node", "bib_id")
    return with_component_totals(
        joins.join_bib_holds(components, tables),
        F.min("bib_id").alias("group_id"),
        F.count("*").alias("group_bibs"),
        F.sum("holds_on_bib").alias("group_holds"),
    ).select("bib_id", "group_id", "group_bibs", "group_holds")


def _filter_valid_phones(df: DataFrame, column: str) -> DataFrame:
    normalized = df.withColumn("number", national_digits(column))
    return normalized.filter(classify_phone_number(F.col("number")) == "valid")


def _same_work_edges(names: DataFrame) -> DataFrame:
    """Build edges between records that share both a title and an author.

    Regular records are matched on each title-author pair (a work). That cross product is too
    large for catch-all records, so works are looked up against their individual names instead.
    """
    catch_alls, catch_all_count = materialize_with_count(
        names.groupBy("bib_id")
        .agg(F.expr("least(count_if(is_title), count_if(NOT is_title)) AS fewer"))
        .filter(F.col("fewer") > MAX_NAMES_TO_COMBINE)
        .select("bib_id")
    )
    regular_names = (
        names.join(catch_alls, "bib_id", "left_anti") if catch_all_count else names
    )
    works = _title_author_pairs(regular_names)
    edges = star_edges(works, "bib_id", "work")
    if not catch_all_count:
        return edges

    catch_all_names = (
        lookup(names, catch_alls, "bib_id").withColumnRenamed("bib_id", "a").distinct()
    )
    catch_all_names = materialize(catch_all_names)
    return edges.union(_catch_all_work_edges(works, catch_all_names)).union(
        _catch_all_overlap_edges(catch_all_names)
    )


def _title_author_pairs(names: DataFrame) -> DataFrame:
    """Return every ``title`` and ``author`` pair per record, with a combined ``work`` key."""
    titles = names.filter("is_title").selectExpr("bib_id", "name AS title")
    authors = names.filter("NOT is_title").selectExpr("bib_id", "name AS author")
    pairs = materialize(lookup(titles, authors, "bib_id"))
    return pairs.selectExpr("*", "title || ' ' || author AS work")


def _catch_all_work_edges(works: DataFrame, catch_all_names: DataFrame) -> DataFrame:
    """Build edges from each catch-all to the minimum ``bib_id`` of each work it matches.

    A work matches if the catch-all has both its title and its author. The name found in fewer
    catch-alls is the first join key, so a common name alone generates no candidate pairs.
    """
    distinct_works = works.groupBy("title", "author").agg(F.min("bib_id").alias("b"))
    for kind in ("title", "author"):
        distinct_works = lookup(
            distinct_works,
            catch_all_names.groupBy("name").count().toDF(kind, f"by_{kind}"),
            kind,
        )
    keyed_works = distinct_works.selectExpr(
        "b",
        "if(by_title <= by_author, title, author) AS name",
        "if(by_title <= by_author, author, title) AS other",
    )
    candidates = lookup(keyed_works, catch_all_names, "name")
    return lookup(
        candidates, catch_all_names.selectExpr("a", "name AS other"), ["a", "other"]
    ).select("a", "b")


def _catch_all_overlap_edges(catch_all_names: DataFrame) -> DataFrame:
    """Build edges that connect catch-alls sharing at least one title and one author.

    The most frequent names are excluded from the self-join. They are few enough to combine into
    title-author pairs, and otherwise only verify candidate pairs generated by rarer names.
    """
    shared_names = (
        catch_all_names.groupBy("is_title", "name").count().filter("count > 1")
    )
    order = [F.desc("count"), F.col("name")]
    top_names = top_n_per_group(
        shared_names, "is_title", order, MAX_NAMES_TO_COMBINE, "place"
    )
    top_names = materialize(top_names.select("name"))
    common = lookup(catch_all_names, top_names, "name")
    rare = catch_all_names.join(top_names, "name", "left_anti")
    edges = star_edges(
        _title_author_pairs(common.withColumnRenamed("a", "bib_id")), "bib_id", "work"
    )

    match_columns = ["a", "b", "is_title"]
    rare_matches = lookup(rare, rare.selectExpr("a AS b", "name"), "name").filter(
        "a < b"
    )
    rare_matches = rare_matches.select(match_columns).distinct()
    candidates = lookup(rare_matches.select("a", "b"), common, "a")
    common_matches = lookup(
        candidates, common.selectExpr("a AS b", "name"), ["b", "name"]
    ).select(match_columns)
    has_title_and_author = F.expr(
        "bool_or(is_title) AND bool_or(NOT is_title) AS matches"
    )
    pair_matches = (
        rare_matches.union(common_matches).groupBy("a", "b").agg(has_title_and_author)
    )
    return edges.union(pair_matches.filter("matches").select("a", "b"))
