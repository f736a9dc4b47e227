"""Test household and duplicate-bib edge cases that random data rarely hits. All data is synthetic."""

import random
from functools import reduce

from pyspark.sql import DataFrame

from duebell import Tables, reports
from duebell.reports import groups, reports_sql
from tests.datasets import write_tables
from tests.helpers import assert_matches_sql


def test_patrons_sharing_record_number_form_household_only_with_valid_phone(
    spark, tmp_path
):
    source = write_tables(
        tmp_path,
        patron_view=[(1, 7), (2, 7), (3, 8), (4, 8), (5, None), (6, None)],
        varfield_view=[("p", 7, "o", "055-555-0100"), ("p", 8, "o", "000-000-0000")],
        patron_record_phone=[
            *[(5, 3, "1 (055) 555 0100"), (6, 1, "0555550101")],
            *[(99, 1, "0555550100"), (99, 1, "0555550101")],
        ],
    )
    households = sorted(reports.shared_phone_households(spark, source).collect())
    assert households == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 3, 1),
        (4, 4, 1),
        (5, 1, 3),
        (6, 6, 1),
    ]


def test_catch_all_record_is_matched_without_title_author_cross_join(spark, tmp_path):
    subfields = [
        (1, marc_tag, "a", f"{marc_tag} no. {n}")
        for marc_tag in ("245", "100")
        for n in range(50_000)
    ]
    subfields += [(2, "245", "a", "245 No 7"), (2, "100", "a", "100 NO 49999")]
    subfields += [(3, "245", "a", "245 no. 8"), (3, "100", "a", "245 no. 8")]
    duplicates = reports.duplicate_bib_groups(
        spark, write_tables(tmp_path, subfield=subfields)
    )
    assert sorted(duplicates.collect()) == [(1, 1, 2, 0), (2, 1, 2, 0)]


def test_common_author_does_not_cross_join_catch_all_and_regular_records(spark, empty):
    def make_subfields(num_rows, bib_id_expr, marc_tag, content_expr):
        select_exprs = (
            f"'{marc_tag}' AS marc_tag",
            "'a' AS tag",
            f"{content_expr} AS content",
        )
        return spark.range(num_rows).selectExpr(
            f"{bib_id_expr} AS record_id", *select_exprs
        )

    # 1,000 catch-all and 200,000 regular records share an author; only one pair also shares a title
    subfield_dfs = [
        make_subfields(65_000, "-1 - id div 65", "245", "'listed ' || id"),
        make_subfields(
            65_000,
            "-1 - id div 65",
            "100",
            "if(id % 65 = 0, 'anonymous', 'writer ' || id)",
        ),
        make_subfields(200_000, "id", "245", "if(id = 7, 'listed 0', 'own ' || id)"),
        make_subfields(200_000, "id", "100", "'Anonymous'"),
    ]
    source = Tables(spark, empty, {"subfield": reduce(DataFrame.union, subfield_dfs)})
    duplicates = reports.duplicate_bib_groups(spark, source)
    assert sorted(duplicates.collect()) == [(-1, -1, 2, 0), (7, -1, 2, 0)]


def test_catch_all_strategy_matches_reference_sql(spark, messy, monkeypatch):
    monkeypatch.setattr(groups, "MAX_NAMES_TO_COMBINE", 0)
    duplicates = reports.duplicate_bib_groups(spark, messy)
    assert_matches_sql(duplicates, reports_sql.DUPLICATE_BIB_GROUPS_SQL, messy)


def test_catch_all_records_match_on_both_common_and_rare_names(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(groups, "MAX_NAMES_TO_COMBINE", 2)
    rng, subfields = random.Random(0), []
    for bib_id in range(400):
        for marc_tag in ("245", "100"):
            names = [f"rare {number}" for number in rng.sample(range(400), 3)]
            names += rng.choice([[], [], [], ["common 1"], ["common 2"]])
            subfields += [(bib_id, marc_tag, "a", name) for name in names]
    source = write_tables(tmp_path, subfield=subfields)
    duplicates = reports.duplicate_bib_groups(spark, source)
    assert_matches_sql(duplicates, reports_sql.DUPLICATE_BIB_GROUPS_SQL, source)


def test_catch_all_records_sharing_author_avoid_quadratic_self_join(
    spark, empty, monkeypatch
):
    monkeypatch.setattr(groups, "MAX_NAMES_TO_COMBINE", 1)
    # A self-join on the shared author would yield five billion pairs. Every third record also shares a title.
    subfield_df = spark.range(100_000).selectExpr(
        "id AS record_id",
        """stack(4, '245', 'a', if(id % 3 = 0, 'poems', 'first ' || id), '245', 'a', 'last ' || id,
                    '100', 'a', 'anonymous', '100', 'a', 'writer ' || id
           ) AS (marc_tag, tag, content)""",
    )
    duplicates = reports.duplicate_bib_groups(
        spark, Tables(spark, empty, {"subfield": subfield_df})
    )
    assert sorted(duplicates.collect()) == [
        (bib_id, 0, 33_334, 0) for bib_id in range(0, 100_000, 3)
    ]
