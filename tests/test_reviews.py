import pytest

from tests.compare import assert_same_rows
from tripkit.plans import review_queries as Q
from tripkit.plans import review_sql as S
from tripkit.plans import reviews as V

CASES = [
    (Q.review_line_rejects, S.REVIEW_LINE_REJECTS_SQL),
    (Q.review_item_initials, S.REVIEW_ITEM_INITIALS_SQL),
    (Q.review_item_words, S.REVIEW_ITEM_WORDS_SQL),
    (Q.review_batches_union, S.REVIEW_BATCHES_UNION_SQL),
    (Q.review_items_in_both, S.REVIEW_ITEMS_IN_BOTH_SQL),
    (Q.review_items_only_first, S.REVIEW_ITEMS_ONLY_FIRST_SQL),
    (Q.review_batches_inner_join, S.REVIEW_BATCHES_INNER_JOIN_SQL),
    (Q.review_batches_left_join, S.REVIEW_BATCHES_LEFT_JOIN_SQL),
    (Q.review_batches_right_join, S.REVIEW_BATCHES_RIGHT_JOIN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_review_report_matches_sql(spark, sf01, query, sql):
    assert_same_rows(query(spark, sf01), sf01, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_review_report_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_parse_review_edge_lines(spark):
    values = ["id,item,cateogry,reviews\r", "1,김밥,분식,12,\r", "2,Tea, 카페 , 7 ,\r", "3,x,한식\r",
              "4,\"Rice, Fried\",중식,5,\r", "5,y,양식,-3", "6,z,양식,1.5,", "7,w,양식,,", "",
              "8,v,양식,99999999999,", "abc,u,양식,4,", "9,t,양식,\t4,"]
    got = {r["line"]: (r["status"], r["id"], r["reviews"]) for r in V.parse_review_lines(_lines(spark, values), "first").collect()}
    assert got["id,item,cateogry,reviews"][0] == "header"
    assert got["1,김밥,분식,12,"] == ("valid", 1, 12)
    assert got["2,Tea, 카페 , 7 ,"] == ("valid", 2, 7)
    assert got["3,x,한식"][0] == "short"
    assert got["4,\"Rice, Fried\",중식,5,"][0] == "bad_count"
    assert got["5,y,양식,-3"] == ("valid", 5, -3)
    assert got["6,z,양식,1.5,"][0] == "bad_count"
    assert got["7,w,양식,,"][0] == "bad_count"
    assert got[""][0] == "short"
    assert got["8,v,양식,99999999999,"][0] == "bad_count"
    assert got["abc,u,양식,4,"] == ("valid", None, 4)
    assert got["9,t,양식,\t4,"][0] == "bad_count"


def test_category_mean_and_item_totals(spark):
    first = V.reviews(_lines(spark, ["1,s,P,0,", "2,s,P,-4,", "3,t,Q,7,", "4,s,P,10,"]))  # a zero and a negative count
    extra = V.reviews(_lines(spark, ["5,s,Q,6,", "6,u,R,1"]))
    cats = {r["category"]: (r["lines"], r["reviews_mean"]) for r in V.category_review_mean(first).collect()}
    assert cats == {"P": (3, 2.0), "Q": (1, 7.0)}
    items = {r["item"]: (r["lines"], r["reviews_sum"], r["reviews_mean"]) for r in V.item_review_totals(first, extra).collect()}
    assert items == {"s": (4, 12, 3.0), "t": (1, 7, 7.0), "u": (1, 1, 1.0)}


def test_set_operations_keep_repeats(spark):
    first = V.reviews(_lines(spark, ["1,a,K,1,", "1,a,K,1,", "2,b,K,2,", "3,c,K,3,"]))
    extra = V.reviews(_lines(spark, ["9,b,K,5,", "9,b,K,6,"]))
    assert sorted(r["item"] for r in V.items_in_both(first, extra).collect()) == ["b"]
    assert sorted((r["item"], r["reviews"]) for r in V.items_only_first(first, extra).collect()) == [("a", 1), ("a", 1), ("c", 3)]
    assert V.batches_join(first, extra, "inner").count() == 2
    assert V.batches_join(first, extra, "left").count() == 5
    assert V.batches_join(first, extra, "right").count() == 2
