"""Registry of the named jobs and of the DuckDB statements that restate them."""

from __future__ import annotations

from tickertone.plans import analytics_sql, archive_sql, insights_sql, market_sql, posts_sql, quotes_sql, series_sql

# Job name -> DuckDB statement over the raw tables, for jobs whose result
# can be stated exactly in SQL.
ORACLE_SQL = {
    "post_decode": posts_sql.DECODED_POSTS_SQL,
    "clean_post_text": posts_sql.CLEANED_POSTS_SQL,
    "score_posts": posts_sql.SCORED_POSTS_SQL,
    "tag_mentions": posts_sql.TAGGED_POSTS_SQL,
    "tag_mentions_whole_word": posts_sql.WHOLE_WORD_TAGGED_POSTS_SQL,
    "local_time_parts": posts_sql.LOCAL_PARTS_SQL,
    "session_posts": posts_sql.SESSION_POSTS_SQL,
    "post_digest_backfill": posts_sql.MINUTE_DIGESTS_SQL,
    "search_terms": posts_sql.SEARCH_TERMS_SQL,
    "track_posts": posts_sql.TRACKED_POSTS_SQL,
    "late_post_report": posts_sql.LATE_RECORDS_SQL,
    "quote_landing_curate": quotes_sql.CURATED_QUOTES_SQL,
    "quote_compact_hour": quotes_sql.CURATED_QUOTES_SQL,
    "quote_hourly_rollup": quotes_sql.HOURLY_ROLLUP_SQL,
    "quote_hourly_rollup_zero_filled": quotes_sql.ZERO_FILLED_ROLLUP_SQL,
    "running_day_range": quotes_sql.RUNNING_RANGE_SQL,
    "quote_candles_5m": quotes_sql.CANDLES_SQL,
    "recent_quotes": quotes_sql.RECENT_QUOTES_SQL,
    "previous_hour_quotes": quotes_sql.PREVIOUS_HOUR_SQL,
    "unpivot_prices": quotes_sql.UNPIVOT_PRICES_SQL,
    "watchlist_quotes": quotes_sql.WATCHLIST_QUOTES_SQL,
    "quote_page_extract": quotes_sql.QUOTE_PAGES_SQL,
    "eod_archive_load": market_sql.EOD_SQL,
    "price_changes": market_sql.PRICE_CHANGES_SQL,
    "new_year_highs": market_sql.YEAR_HIGHS_SQL,
    "new_year_lows": market_sql.YEAR_LOWS_SQL,
    "top_gainers": market_sql.TOP_GAINERS_SQL,
    "top_losers": market_sql.TOP_LOSERS_SQL,
    "market_breadth": market_sql.BREADTH_SQL,
    "most_active_monthly": market_sql.MOST_ACTIVE_SQL,
    "missing_eod_days": market_sql.MISSING_DAYS_SQL,
    "watch_board_load": market_sql.WATCH_BOARD_SQL,
    "breadth_feed_load": market_sql.BREADTH_FEED_SQL,
    "index_feed_load": market_sql.INDEX_FEED_SQL,
    "list_indices": market_sql.LIST_INDICES_SQL,
    "index_quote": market_sql.INDEX_QUOTE_SQL,
    "board_in_universe": market_sql.BOARD_IN_UNIVERSE_SQL,
    "symbol_master_load": market_sql.SYMBOL_MASTER_SQL,
    "lot_sizes_load": market_sql.LOT_SIZES_SQL,
    "validate_symbols": market_sql.VALIDATE_SYMBOLS_SQL,
    "ohl_screen": market_sql.OHL_SCREEN_SQL,
    "screen_counts": market_sql.SCREEN_COUNTS_SQL,
    "mark_positions": market_sql.MARKS_SQL,
    "net_pnl": market_sql.NET_PNL_SQL,
    "ohl_screen_pnl": market_sql.NET_PNL_SQL,
    "top_posts_daily": analytics_sql.TOP_POSTS_DAILY_SQL,
    "flatten_digests": analytics_sql.FLAT_DIGESTS_SQL,
    "symbol_sentiment_hourly": analytics_sql.HOURLY_SENTIMENT_SQL,
    "mention_spikes": analytics_sql.MENTION_SPIKES_SQL,
    "top_hashtags_daily": analytics_sql.HASHTAGS_DAILY_SQL,
    "popular_posts_hourly": analytics_sql.POPULAR_POSTS_SQL,
    "company_timeline": analytics_sql.TIMELINE_SQL,
    "validate_indices": market_sql.VALIDATE_INDICES_SQL,
    "movers_feed_load": market_sql.MOVERS_SQL,
    "normalize_listing_dates": market_sql.LISTING_DATES_SQL,
    "watchlist_load": market_sql.WATCHLIST_SQL,
    "quote_lookup": quotes_sql.QUOTE_LOOKUP_SQL,
    "quote_history_append": quotes_sql.HISTORY_APPEND_SQL,
    "digest_lookup": posts_sql.DIGEST_LOOKUP_SQL,
    "position_marks_intraday": market_sql.INTRADAY_MARKS_SQL,
    "trading_calendar": market_sql.TRADING_CALENDAR_SQL,
    "post_price_impact": series_sql.PRICE_IMPACT_SQL,
    "quote_minute_series": series_sql.MINUTE_SERIES_SQL,
    "return_correlations": series_sql.CORRELATIONS_SQL,
    "company_daily_brief": insights_sql.DAILY_BRIEF_SQL,
    "sentiment_backtest": insights_sql.BACKTEST_SQL,
    "quote_eod_reconciliation": insights_sql.RECONCILIATION_SQL,
    "post_archive_load": archive_sql.ARCHIVE_POSTS_SQL,
    "archive_post_latest": archive_sql.LATEST_PULLS_SQL,
}


def jobs():
    """Job name -> function of (spark, root)."""
    from tickertone.plans import analytics, archive, direction, insights, market, posts, quotes, series, trading
    modules = [posts, analytics, quotes, market, archive, series, trading, direction, insights]
    found = {}
    for module in modules:
        for name in getattr(module, "JOB_NAMES", []):
            found[name] = getattr(module, name)
    return found
