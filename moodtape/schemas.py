"""Explicit schemas for the input tables. No job uses schema inference."""

POST_FIELDS = (
    "id",
    "title",
    "selftext",
    "score",
    "num_comments",
    "created_utc",
    "subreddit",
)
PRICE_FIELDS = ("close", "high", "low", "open")
BAR_FIELDS = (*PRICE_FIELDS, "volume")

POSTS_SCHEMA = (
    "id string, title string, selftext string, score bigint, num_comments bigint, "
    "created_utc timestamp, subreddit string, fetched_at timestamp"
)
POST_FEED_SCHEMA = "line_id bigint, fetched_at timestamp, payload string"
ASSETS_SCHEMA = (
    "asset string, ticker string, subreddits array<string>, keywords array<string>"
)
PRICE_BARS_SCHEMA = (
    "ticker string, date date, close double, high double, low double, open double, "
    "volume bigint, fetched_at timestamp"
)
SENTIMENT_ARCHIVE_SCHEMA = (
    "asset string, period string, date date, avg_sentiment double"
)
CSV_FILES_SCHEMA = "file_name string, file_text string"
STUDY_PERIODS_SCHEMA = "period string, start_date date, end_date date, priority int"
STRATEGY_PARAMS_SCHEMA = (
    "param_id bigint, sentiment_threshold double, proba_threshold double, "
    "use_alerts boolean, enable_short boolean, short_threshold double"
)
LEXICON_SCHEMA = "token string, valence double"
WORD_LISTS_SCHEMA = "token string, list_name string"
LEMMAS_SCHEMA = "token string, lemma string"
IDIOMS_SCHEMA = "phrase string, valence double"

INPUT_TABLES = {
    "posts": POSTS_SCHEMA,
    "post_feed": POST_FEED_SCHEMA,
    "assets": ASSETS_SCHEMA,
    "price_bars": PRICE_BARS_SCHEMA,
    "sentiment_archive": SENTIMENT_ARCHIVE_SCHEMA,
    "csv_files": CSV_FILES_SCHEMA,
    "study_periods": STUDY_PERIODS_SCHEMA,
    "strategy_params": STRATEGY_PARAMS_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
    "word_lists": WORD_LISTS_SCHEMA,
    "lemmas": LEMMAS_SCHEMA,
    "idioms": IDIOMS_SCHEMA,
}

# Required (non-null) columns of each input table.
KEY_COLUMNS = {
    "posts": ("id", "created_utc", "subreddit", "fetched_at"),
    "post_feed": ("line_id", "fetched_at"),
    "assets": ("asset",),
    "price_bars": ("ticker", "date", "fetched_at"),
    "sentiment_archive": ("asset", "period", "date"),
    "csv_files": ("file_name",),
    "study_periods": ("period", "start_date", "end_date"),
    "strategy_params": ("param_id",),
    "lexicon": ("token",),
    "word_lists": ("token", "list_name"),
    "lemmas": ("token",),
    "idioms": ("phrase",),
}

# Schemas of job outputs read by downstream jobs.
POST_SCORES_SCHEMA = "created_utc timestamp, sentiment double"
PRICES_SCHEMA = "asset string, date date, close double, high double, low double, open double, volume bigint"
DAILY_SENTIMENT_SCHEMA = (
    "asset string, period string, date date, n_posts bigint, avg_sentiment double"
)
WORD_TAGGER_SCHEMA = "place bigint, symbol string, probabilities array<double>"
SENTIMENT_HISTORY_SCHEMA = (
    "asset string, date date, known_from timestamp, known_to timestamp, n_posts bigint, "
    "avg_sentiment double"
)
