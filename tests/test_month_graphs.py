"""The link graph of every month, derived from one row for each pair of pages."""

from datetime import date

from rankflow.plans.page_ranks import monthly_edges


def test_a_pair_has_one_edge_a_month_with_all_its_links_so_far(spark):
    may, june, july = (date(2024, m, 1) for m in (5, 6, 7))
    pairs = [(1, 2, [(july, 4), (may, 2)]), (2, 0, [(june, 1)]), (3, 3, [(july, 5)])]
    rows = monthly_edges(spark.createDataFrame(pairs, "src long, dst long, counts array<struct<seen: date, links: long>>")).collect()
    assert sorted(map(tuple, rows)) == [(may, 1, 2, 2), (june, 1, 2, 2), (june, 2, 0, 1), (july, 1, 2, 6), (july, 2, 0, 1), (july, 3, 3, 5)]
