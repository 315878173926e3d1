"""Property: rendering typed rows to log lines and parsing them back returns the same values.

Rows are generated (made up for the test) with awkward but valid values:
Unicode user names, colons in addresses, spaces, quotes and query strings
in paths, empty agents and missing sizes.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.operators.parse import parse_auth, parse_firewall, parse_web
from loglens.sources.render import render_auth, render_firewall, render_web

NO_SPACE = st.characters(blacklist_categories=("Cs", "Zs", "Zl", "Zp", "Cc"), blacklist_characters=" \t\n\x0b\f\r")
WORD = st.text(st.sampled_from("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_"), min_size=1,
               max_size=8)
TOKEN = st.text(NO_SPACE, min_size=1, max_size=24)
TIMES = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31)).map(
    lambda t: t.replace(microsecond=0))
PATH = st.text(st.characters(blacklist_categories=("Cs", "Cc")), max_size=40).filter(
    lambda p: " HTTP/" not in p)
AGENT = st.text(st.characters(blacklist_categories=("Cs", "Cc"), blacklist_characters='"'), max_size=30)

AUTH_ROW = st.tuples(TIMES, st.sampled_from(["Failed", "Accepted"]), TOKEN, TOKEN, st.integers(0, 2 ** 31 - 1))
FW_ROW = st.tuples(TIMES, WORD, WORD, TOKEN, TOKEN, st.integers(0, 2 ** 31 - 1))
WEB_ROW = st.tuples(TOKEN, TIMES, st.text(st.sampled_from("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), min_size=1, max_size=7),
                    PATH, st.integers(100, 999), st.one_of(st.none(), st.integers(0, 2 ** 62)), AGENT)

RELAXED = settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                           HealthCheck.data_too_large])


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _lines(df):
    return df.select(F.lit(None).cast("bigint").alias("line_id"), "value")


@RELAXED
@given(rows=st.lists(AUTH_ROW, min_size=1, max_size=150))
def test_auth_round_trip(spark, rows):
    schema = "timestamp timestamp_ntz, status string, username string, ip_address string, port int"
    typed = spark.createDataFrame(rows, schema)
    back = parse_auth(_lines(render_auth(typed))).drop("line_id")
    assert _same(back, typed)


@RELAXED
@given(rows=st.lists(FW_ROW, min_size=1, max_size=150))
def test_firewall_round_trip(spark, rows):
    schema = "timestamp timestamp_ntz, action string, protocol string, src_ip string, dst_ip string, dst_port int"
    typed = spark.createDataFrame(rows, schema)
    back = parse_firewall(_lines(render_firewall(typed))).drop("line_id")
    assert _same(back, typed)


@RELAXED
@given(rows=st.lists(WEB_ROW, min_size=1, max_size=150))
def test_web_round_trip(spark, rows):
    schema = ("ip_address string, timestamp timestamp_ntz, method string, path string, status_code int, "
              "response_size bigint, user_agent string")
    typed = spark.createDataFrame(rows, schema)
    back = parse_web(_lines(render_web(typed))).drop("line_id")
    assert _same(back, typed)
