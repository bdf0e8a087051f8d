"""The plans used beyond broadcast or block limits give the same rows."""
from tickertone.operators.mentions import mentioning_posts, tag_mentions
from tickertone.plans import posts
from tickertone.plans.common import decoded_posts, symbols


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_late_report_blocks_do_not_change_rows(spark, sf001):
    one_block = posts.late_post_report(spark, sf001)
    tiny_blocks = posts.late_post_report(spark, sf001, block=7)
    assert one_block.count() > 0
    assert _rows(tiny_blocks) == _rows(one_block)


def test_substring_join_equals_broadcast_tagging(spark, sf0001):
    p = decoded_posts(spark, sf0001)
    s = symbols(spark, sf0001)
    cols = ["partition", "offset", "symbol"]
    broadcast = tag_mentions(p, s).select(*cols)
    joined = tag_mentions(p, s, limit=0).select(*cols)
    assert _rows(joined) == _rows(broadcast)
    whole = tag_mentions(p, s, whole_word=True).select(*cols)
    whole_joined = tag_mentions(p, s, whole_word=True, limit=0).select(*cols)
    assert _rows(whole_joined) == _rows(whole)
    assert _rows(mentioning_posts(p, s, limit=0)) == _rows(mentioning_posts(p, s))
