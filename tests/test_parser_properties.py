"""Generated lines: the Spark parsers agree with a direct statement of the parsing rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripkit.plans import ratings as R
from tripkit.plans import reviews as V

INT_MAX, LONG_MAX = 2 ** 31 - 1, 2 ** 63 - 1

field_text = st.one_of(
    st.integers(min_value=0, max_value=10 ** 12).map(str),
    st.sampled_from(["", "NaN", "4.0", " 3", "-1", "+2", "007", "99999999999999999999", "x", "김밥", " 12 "]),
    st.text(alphabet="0123456789 -.a\t,\r", max_size=6),
)


def _strip_cr(line):
    return line[:-1] if line.endswith("\r") else line


def expected_rating(line):
    fields = _strip_cr(line).split("\t")
    if len(fields) < 4:
        return "short", None
    limits = [LONG_MAX, INT_MAX, INT_MAX, LONG_MAX]
    values = []
    for text, limit in zip(fields[:4], limits):
        if not re.fullmatch(r"[0-9]+", text) or int(text) > limit:
            return "not_number", None
        values.append(int(text))
    return None, tuple(values)


def expected_review(line):
    line = _strip_cr(line)
    if line == "id,item,cateogry,reviews":
        return "header", None
    fields = line.split(",")
    if len(fields) < 4:
        return "short", None
    count = fields[3].strip(" ")
    if not re.fullmatch(r"-?[0-9]+", count) or not -2 ** 31 <= int(count) <= INT_MAX:
        return "bad_count", None
    ident = int(fields[0]) if re.fullmatch(r"[0-9]+", fields[0]) and int(fields[0]) <= INT_MAX else None
    return "valid", (ident, fields[1], fields[2], int(count))


rating_lines = st.lists(st.lists(field_text, min_size=0, max_size=6).map("\t".join)
                        .flatmap(lambda s: st.sampled_from([s, s + "\r", s + "\r\r"])), min_size=1, max_size=60)
review_lines = st.lists(st.one_of(st.just("id,item,cateogry,reviews\r"),
                                  st.lists(field_text, min_size=0, max_size=6).map(",".join)
                                  .flatmap(lambda s: st.sampled_from([s, s + ",\r", s + "\r"]))),
                        min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=rating_lines)
def test_rating_parser_matches_rules(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = sorted(((r["line"], r["reason"], None if r["reason"] else (r["user_id"], r["movie_id"], r["rating"], r["rated_at"]))
                  for r in R.parse_rating_lines(df).collect()), key=repr)
    want = sorted(((_strip_cr(v), *expected_rating(v)) for v in lines), key=repr)
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=review_lines)
def test_review_parser_matches_rules(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = sorted(((r["line"], r["status"], (r["id"], r["item"], r["category"], r["reviews"]) if r["status"] == "valid" else None)
                  for r in V.parse_review_lines(df, "first").collect()), key=repr)
    want = sorted(((_strip_cr(v), *expected_review(v)) for v in lines), key=repr)
    assert got == want
