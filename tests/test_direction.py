"""The next-hour model on made-up hours whose direction follows the posts' mood."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tickertone.plans import direction

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(30)]


def hours(spark, change_after=None):
    """Quotes and mentions of 5 symbols; prices rise after hours of good mood."""
    rng, quotes, mentions = random.Random(9), [], []
    for symbol in "ABCDE":
        for day in DAYS:
            price = 100.0
            for hour in range(9, 16):
                start = dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc) - dt.timedelta(hours=5, minutes=30)
                mood = rng.choice([-0.5, 0.0, 0.1, 0.4])
                if change_after and (day, hour) > change_after:
                    mood, price = -mood, price * 3
                quotes.append((symbol, day, hour, start, 0, price))
                mentions.append((symbol, start + dt.timedelta(minutes=7), mood))
                price += 1 if mood > 0 else -1
    return (spark.createDataFrame(quotes, "symbol string, trade_date date, hour int, quote_ts timestamp, row_index long, last_price double"),
            spark.createDataFrame(mentions, "symbol string, ts timestamp, polarity double"))


def predictions(spark, path, **changes):
    cases = direction.hourly_cases(*hours(spark, **changes))
    start = direction.first_test_day(cases)
    assert start == DAYS[24]
    direction.train(cases.where(F.col("trade_date") < start), path)
    return {tuple(r[:3]): r for r in direction.predict(cases.where(F.col("trade_date") >= start), path)
            .select(*direction.CASE_KEYS, "up", "p_up").collect()}


def test_a_rule_in_the_posts_is_learned_and_later_rows_change_nothing(spark, tmp_path):
    found = predictions(spark, str(tmp_path / "a"))
    assert len(found) == 5 * 6 * 6
    assert sum((r.p_up > 0.5) == r.up for r in found.values()) >= 0.9 * len(found)
    changed = predictions(spark, str(tmp_path / "b"), change_after=(DAYS[26], 11))
    earlier = [key for key in found if key[1:] <= (DAYS[26], 11)]
    assert earlier and all(found[key].p_up == changed[key].p_up for key in earlier)


def test_one_day_alone_trains_no_model(spark):
    quotes, mentions = hours(spark)
    cases = direction.hourly_cases(quotes.where(F.col("trade_date") == DAYS[0]), mentions)
    assert direction.first_test_day(cases) == DAYS[0]
    assert direction.first_test_day(cases.where("false")) is None
