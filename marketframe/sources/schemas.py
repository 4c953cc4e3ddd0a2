"""Explicit schemas for the landed tables. Nothing is inferred, and undeclared columns are ignored."""

SCHEMAS = {
    "instruments": "ticker string, is_loaded boolean, in_universe boolean, is_traded boolean",
    "daily_bars": (
        "ticker string, bar_date string, px_open double, px_high double, px_low double,"
        " px_close double, volume bigint, received_on date"
    ),
    "open_quotes": "quote_id bigint, run_date date, ticker string, bar_date string, px_open double",
    "account_positions": (
        "account_id bigint, ticker string, sec_type string, shares double, avg_cost double,"
        " reported_at timestamp_ntz"
    ),
    "trade_ticks": "tick_id bigint, session_date date, time_ms int, sym string, price double",
    "feed_messages": (
        "msg_id bigint, session_date date, msg_type string, item_count int, tag string,"
        " table_name string, ticks array<struct<time_ms: int, sym: binary, price: double>>,"
        " error_text string"
    ),
    "subscriptions": "subscriber_id bigint, table_name string, sym string",
    "field_list": "field_name string",
}
