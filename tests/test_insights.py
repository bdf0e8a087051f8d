"""Hand-worked cases of influence, briefs, backtest, price check and alerts; all rows are made up for the tests."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from tickertone.operators import backtest, briefs, influence, polarity, reconcile
from tickertone.streaming.alerts import moves

UTC = dt.timezone.utc


def at(day, hour, minute=0, second=0):
    """A local (UTC+05:30) clock reading in January 2024 as an instant."""
    return dt.datetime(2024, 1, day, hour, minute, second, tzinfo=UTC) - dt.timedelta(hours=5, minutes=30)


def test_influence_equals_plain_iteration(spark):
    rng = random.Random(5)
    links = [(f"a{rng.randrange(12)}", f"a{rng.randrange(20)}") for _ in range(80)]
    links = [(a, b) for a, b in links if a != b] + [("x", "y"), ("y", "x")]
    accounts = sorted({name for link in links for name in link})
    n, weights, sent = len(accounts), Counter(links), Counter(a for a, _ in links)
    held = dict.fromkeys(accounts, 1 / n)
    for _ in range(400):
        idle = sum(held[a] for a in accounts if not sent[a])
        new = {b: 0.15 / n + 0.85 * idle / n for b in accounts}
        for (a, b), w in weights.items():
            new[b] += 0.85 * held[a] * w / sent[a]
        held = new
    found = {r.account: r for r in influence.influence(spark.createDataFrame(links, "account string, reposted string")).collect()}
    assert sum(r.influence for r in found.values()) == pytest.approx(1)
    assert {a: r.influence for a, r in found.items()} == pytest.approx(held, rel=1e-8)
    for b in accounts:
        assert (found[b].n_reposts, found[b].n_reposters) == (
            sum(w for (_, to), w in weights.items() if to == b), len({a for a, to in links if to == b}))


def test_reposts_are_read_from_the_start_of_a_text(spark):
    posts = [("Ann", "RT @Bob_1: VAYU up"), ("ann", "  RT @bob_1-x VAYU"), ("ann", "so RT @bob_1 VAYU"), ("Bob", "RT @BOB VAYU"),
             (None, "RT @bob_1 VAYU"), ("ann", "RT  @bob_1"), ("ann", "rt @bob_1"), ("ann", "RT @b VAYU"), ("ann", None)]
    found = influence.reposts(spark.createDataFrame(posts, "author_name string, text string")).collect()
    assert [tuple(r) for r in found] == [("ann", "bob_1"), ("ann", "bob_1-x")]
    assert influence.influence(spark.createDataFrame([], "account string, reposted string")).count() == 0


def test_brief_names_the_words_of_the_day(spark):
    said = [("V", at(2, 10), 0.5, "Rise rise today"), ("V", at(3, 10), 0.0, "rise"), ("V", at(3, 11), -0.5, "fall now"),
            ("W", at(3, 11), 0.0, "")]
    mentions = spark.createDataFrame(said, "symbol string, ts timestamp, polarity double, clean_text string")
    changes = spark.createDataFrame([("V", dt.date(2024, 1, 3), 9.0, None), ("V", dt.date(2024, 1, 4), 8.0, -11.11), ("Z", dt.date(2024, 1, 4), 1.0, 0.0)],
                                    "symbol string, trade_date date, close double, pct_change double")
    tracked = spark.createDataFrame([("V",), ("W",)], "symbol string")
    found = {(r.symbol, r.trade_date.day): tuple(r)[2:] for r in briefs.daily_brief(mentions, changes, tracked).collect()}
    assert found == {("V", 2): (None, None, 1, 0.5, []), ("V", 3): (9.0, None, 2, -0.25, ["fall", "now"]),
                     ("V", 4): (8.0, -11.11, 0, None, []), ("W", 3): (None, None, 1, 0.0, [])}


def test_backtest_uses_posts_before_the_opening_only(spark):
    friday, monday, tuesday, wednesday = 5, 8, 9, 10
    prices = spark.createDataFrame([(s, dt.date(2024, 1, d), o, c) for s, d, o, c in [
        ("V", friday, 10.0, 10.0), ("V", monday, 10.0, 11.0), ("W", monday, 10.0, 12.0), ("V", tuesday, 10.0, 5.0), ("V", wednesday, 10.0, 20.0),
        ("W", wednesday, 0.0, 20.0)]], "symbol string, trade_date date, open double, close double")
    said = [("V", at(friday, 8, 59, 59), -1.0), ("V", at(friday, 9), 0.5), ("V", at(7, 12), 0.1), ("V", at(monday, 8, 59, 59), 0.1),
            ("W", at(monday, 1), -0.2), ("V", at(monday, 9), 0.3), ("V", at(tuesday, 8), -0.3), ("V", at(tuesday, 9), -0.1), ("W", at(tuesday, 9), 0.4)]
    found = backtest.backtest(spark.createDataFrame(said, "symbol string, ts timestamp, polarity double"), prices).orderBy("trade_date").collect()
    assert [(r.trade_date.day, r.n_long, r.n_short) for r in found] == [(monday, 1, 1), (tuesday, 0, 0), (wednesday, 0, 1)]
    assert [r.day_return for r in found] == pytest.approx([-0.05, 0.0, -1.0])
    assert [r.growth for r in found] == pytest.approx([0.95, 0.95, 0.0])


def test_prices_on_one_side_only_are_named(spark):
    day, next_day, uncollected = (dt.date(2024, 1, d) for d in (2, 3, 4))
    quotes = spark.createDataFrame([
        ("V", day, at(2, 10), 0, 5.0, 6.0, 4.0, 5.0), ("V", day, at(2, 11), 0, None, 7.0, 4.5, 5.5), ("W", next_day, at(3, 10), 0, 1.0, 1.0, 1.0, 1.0),
        ("X", day, at(2, 10), 0, 1.0, None, None, 1.0)],
        "symbol string, trade_date date, quote_ts timestamp, row_index long, open double, day_high double, day_low double, last_price double")
    official = spark.createDataFrame([
        ("V", day, 5.0, 7.0, 4.0, 5.5), ("V", next_day, 1.0, 1.0, 1.0, 1.0), ("V", uncollected, 1.0, 1.0, 1.0, 1.0), ("Never", day, 1.0, 1.0, 1.0, 1.0),
        ("X", day, 1.0, 2.0, None, 1.01)], "symbol string, trade_date date, open double, high double, low double, last double")
    found = {(r.symbol, r.trade_date): r.status for r in reconcile.reconcile(quotes, official).collect()}
    assert found == {("V", day): "agrees", ("V", next_day): "no_quotes", ("W", next_day): "no_eod", ("X", day): "differs"}


def test_a_move_of_exactly_one_percent_raises_an_alert():
    # From 101.101 a fall of 1% ends at 100.08999.
    prices = [100.1, 101.1, 101.101, 100.1, 100.09, 100.08999]
    raised, base = moves(prices, None)
    assert [place for place, _, _ in raised] == [2, 5] and base == Decimal("100.08999")
    first, middle = moves(prices[:3], None)
    rest, last = moves(prices[3:], middle)
    assert first + [(place + 3, before, price) for place, before, price in rest] == raised and last == base
    assert [place for place, _, _ in moves([p * 10 for p in (100.0, 101.0, 99.99)], None)[0]] == [1, 2]


def test_modifiers_and_negators_change_the_next_word(spark):
    model = spark.createDataFrame([("good", 0.7, None), ("bad", -0.6, None), ("very", 0.2, 1.3), ("fine", 0.9, None)],
                                  "word string, polarity double, intensity double")
    cases = {"Good": 0.7, "very good": 0.91, "very fine": 1.0, "not bad": 0.3, "very": 0.2, "very odd": 0.2, "good and bad": 0.05, "odd": 0.0, "": 0.0, None: 0.0}
    posts = spark.createDataFrame([(0, i, text) for i, text in enumerate(cases)], "partition int, offset long, clean_text string")
    found = polarity.model_polarity(posts, model).orderBy("offset").collect()
    assert [r.polarity for r in found] == pytest.approx(list(cases.values()))


def test_every_post_has_a_model_polarity(spark, sf0001):
    from tickertone.plans import insights, posts
    found = insights.post_polarity_model(spark, sf0001)
    assert found.count() == posts.post_decode(spark, sf0001).count() and found.where("polarity <> 0").count() > 0
