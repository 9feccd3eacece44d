"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the landed tables registered as views
under their own names.  They are independent statements of the job
definitions, used by the test suite to check the Spark plans value by value.
Instants are computed on epoch microseconds so the statements do not depend
on the engine's time-zone setting.  NaN is recognised by its text form: DuckDB
folds ``isnan`` on a stored column from the Parquet min/max statistics, which
leave NaN out.
"""

from __future__ import annotations

EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"

# Latest landing per post id; created_at from epoch seconds.
POSTS = f"""
posts AS (
  SELECT post_id, subreddit, title, body, num_comments, created_at, reddit_url, external_url, fetched_at
  FROM (
    SELECT id AS post_id, subreddit, title, selftext AS body, num_comments,
           {EPOCH} + to_microseconds(CAST(round(created_utc * 1000000) AS BIGINT)) AS created_at,
           'https://reddit.com' || permalink AS reddit_url, url AS external_url, fetched_at,
           row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, num_comments DESC, title DESC, selftext DESC) AS rn
    FROM raw_posts) WHERE rn = 1)"""

# (asset, subreddit, term) searches with 1-based positions.
CATALOG = """
subs AS (SELECT asset, subreddits[i] AS subreddit, i AS subreddit_pos FROM coins, range(1, len(subreddits) + 1) r(i)),
terms AS (SELECT asset, search_terms[i] AS search_term, i AS term_pos FROM coins, range(1, len(search_terms) + 1) r(i)),
cat AS (SELECT s.asset, s.subreddit, s.subreddit_pos, t.search_term, t.term_pos FROM subs s JOIN terms t USING (asset))"""

NORM_TEXT = "' ' || regexp_replace(lower(coalesce(p.title, '') || ' ' || coalesce(p.body, '')), '[^a-z0-9$]+', ' ', 'g') || ' '"
NORM_TERM = "' ' || regexp_replace(lower(c.search_term), '[^a-z0-9$]+', ' ', 'g') || ' '"

MATCHES = f"""
matches AS (
  SELECT c.asset, c.subreddit_pos, c.search_term, c.term_pos, p.*
  FROM posts p JOIN cat c ON p.subreddit = c.subreddit
  WHERE contains({NORM_TEXT}, {NORM_TERM})),
members AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY asset, post_id ORDER BY subreddit_pos, term_pos) AS rn FROM matches)
  WHERE rn = 1)"""

SCORES = """
scores AS (
  SELECT post_id, model, scored_at, label,
         CASE lower(label) WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 WHEN 'neutral' THEN 0 END AS sentiment_score,
         CASE WHEN lower(CAST(confidence AS VARCHAR)) = 'nan' THEN NULL ELSE confidence END AS confidence,
         rescored
  FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY scored_at DESC, model DESC, label DESC NULLS LAST, confidence DESC NULLS LAST) AS rn,
           min(scored_at) OVER (PARTITION BY post_id) <> max(scored_at) OVER (PARTITION BY post_id) AS rescored
    FROM classifier_outputs) WHERE rn = 1)"""


def ny_floor(ts: str) -> str:
    """SQL floor of an instant to the whole hour of New York wall-clock time."""
    return f"({ts} - to_microseconds(CAST(epoch_us(timezone('America/New_York', {ts})) % 3600000000 AS BIGINT)))"


SCORED = f"""
scored AS (
  SELECT m.asset, m.post_id, m.search_term, m.subreddit, m.title, m.body, m.num_comments, m.created_at,
         {ny_floor('m.created_at')} AS hour,
         coalesce(m.title, '') || ' ' || coalesce(m.body, '') AS text,
         s.label AS sentiment, s.confidence, s.sentiment_score
  FROM members m LEFT JOIN scores s USING (post_id))"""

# Candle arrays of well-formed 200 payloads, with the catalog asset.
KLINES = f"""
parsed AS (
  SELECT k.*, c.asset,
         CASE WHEN k.status_code = 200 AND k.body IS NOT NULL AND json_valid(k.body) AND json_type(k.body) = 'ARRAY'
                   AND coalesce(list_bool_and([json_type(e) = 'ARRAY' AND json_array_length(e) = 12 FOR e IN json_extract(k.body, '$[*]')]), true)
              THEN from_json(k.body, '[["VARCHAR"]]') END AS rows_
  FROM kline_payloads k LEFT JOIN coins c ON c.trading_pair = k.symbol),
decoded AS (
  SELECT payload_id, asset, interval, fetched_at,
         {EPOCH} + to_microseconds(CAST(r[1] AS BIGINT) * 1000) AS open_time,
         TRY_CAST(r[2] AS DOUBLE) AS open, TRY_CAST(r[3] AS DOUBLE) AS high, TRY_CAST(r[4] AS DOUBLE) AS low,
         TRY_CAST(r[5] AS DOUBLE) AS close, TRY_CAST(r[6] AS DOUBLE) AS volume,
         {EPOCH} + to_microseconds(CAST(r[7] AS BIGINT) * 1000) AS close_time,
         TRY_CAST(r[8] AS DOUBLE) AS quote_asset_volume, TRY_CAST(r[9] AS BIGINT) AS number_of_trades,
         TRY_CAST(r[10] AS DOUBLE) AS taker_buy_base_volume, TRY_CAST(r[11] AS DOUBLE) AS taker_buy_quote_volume,
         r[12] AS ignore
  FROM (SELECT payload_id, asset, interval, fetched_at, unnest(rows_) AS r FROM parsed WHERE rows_ IS NOT NULL)),
candles AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY asset, interval, open_time ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM decoded WHERE asset IS NOT NULL) WHERE rn = 1)"""

COMBINED = f"""
hourly AS (
  SELECT asset, hour, avg(sentiment_score) AS average_sentiment, count(post_id) AS mentions, avg(confidence) AS average_confidence
  FROM scored GROUP BY asset, hour),
combined AS (
  SELECT c.asset, c.open_time AS hour, c.open_time, c.open, c.high, c.low, c.close, c.volume, c.close_time,
         c.quote_asset_volume, c.number_of_trades, c.taker_buy_base_volume, c.taker_buy_quote_volume,
         coalesce(h.average_sentiment, 0.0) AS average_sentiment, CAST(coalesce(h.mentions, 0) AS BIGINT) AS mentions,
         coalesce(h.average_confidence, 0.0) AS average_confidence
  FROM candles c LEFT JOIN hourly h ON h.asset = c.asset AND h.hour = c.open_time
  WHERE c.interval = '1h')"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


HOURLY_SENTIMENT_SQL = _with(POSTS, CATALOG, MATCHES, SCORES, SCORED) + """
SELECT asset, hour, avg(sentiment_score) AS average_sentiment, count(post_id) AS mentions, avg(confidence) AS average_confidence
FROM scored GROUP BY asset, hour"""

SCORED_POSTS_SQL = _with(POSTS, CATALOG, MATCHES, SCORES, SCORED) + "\nSELECT * FROM scored"

UNION_DEDUP_POSTS_SQL = _with(POSTS, CATALOG, MATCHES) + """
SELECT asset, post_id, subreddit, search_term, title, body, created_at, num_comments FROM members"""

CROSS_ASSET_POSTS_SQL = _with(POSTS, CATALOG, MATCHES) + """
SELECT post_id, any_value(subreddit) AS subreddit, list_sort(list(DISTINCT asset)) AS assets, CAST(count(DISTINCT asset) AS INTEGER) AS asset_count
FROM members GROUP BY post_id HAVING count(DISTINCT asset) >= 2"""

DECODE_KLINES_SQL = _with(KLINES) + f"""
SELECT *, {ny_floor('close_time')} AS hour FROM decoded"""

CANDLE_INGEST_SQL = _with(KLINES) + f"""
SELECT asset, interval, open_time, close_time, open, high, low, close, volume, quote_asset_volume, number_of_trades,
       taker_buy_base_volume, taker_buy_quote_volume, {ny_floor('open_time')} AS hour, payload_id, fetched_at
FROM candles"""

PAYLOAD_VALIDATION_SQL = _with(KLINES) + """
SELECT payload_id, symbol, interval, fetched_at, verdict,
       CAST(CASE WHEN verdict IN ('ok', 'unknown_symbol') THEN len(rows_) ELSE 0 END AS INTEGER) AS candles,
       coalesce(verdict = 'ok' AND TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(rows_[-1][7] AS BIGINT) * 1000) > fetched_at, false) AS open_candle
FROM (
  SELECT *, CASE WHEN status_code <> 200 THEN 'http_error' WHEN body IS NULL THEN 'no_body'
                 WHEN rows_ IS NULL THEN 'unparsable' WHEN len(rows_) = 0 THEN 'empty'
                 WHEN asset IS NULL THEN 'unknown_symbol' ELSE 'ok' END AS verdict
  FROM parsed)"""

MERGE_MARKET_SENTIMENT_SQL = _with(POSTS, CATALOG, MATCHES, SCORES, SCORED, KLINES, COMBINED) + """
SELECT asset, hour, open, high, low, close, volume, number_of_trades, average_sentiment, mentions, average_confidence FROM combined"""

HOURLY_SENTIMENT_RUN_SQL = _with(POSTS, CATALOG, MATCHES, SCORES, SCORED, KLINES, COMBINED) + "\nSELECT * FROM combined"

CLASSIFIER_OUTPUT_INGEST_SQL = _with(SCORES) + """
SELECT post_id, model, scored_at, label,
       CASE WHEN lower(label) IN ('positive', 'negative', 'neutral') THEN lower(label) END AS sentiment,
       CAST(sentiment_score AS INTEGER) AS sentiment_score, confidence, rescored
FROM scores"""

FORWARD_RETURN_SQL = _with(POSTS, CATALOG, MATCHES, SCORES, SCORED, KLINES, COMBINED) + """
SELECT asset, hour, close,
       CASE WHEN c0 IS NULL OR isnan(c0) OR c0 = 0 OR c1 IS NULL OR isnan(c1) THEN NULL ELSE c1 / c0 - 1 END AS forward_return
FROM (SELECT asset, hour, close, close AS c0, lead(close, 1) OVER (PARTITION BY asset ORDER BY hour) AS c1 FROM combined)"""

PRICE_DIVERGENCE_SQL = _with(POSTS, CATALOG, MATCHES, SCORES, SCORED, KLINES, COMBINED) + """
SELECT asset, hour, close, average_sentiment, mentions, price_trend,
       coalesce(price_trend IS NOT NULL AND sign(average_sentiment) <> sign(price_trend)
                AND abs(average_sentiment) >= 0.15 AND abs(price_trend) >= 0.005, false) AS sentiment_price_divergence
FROM (
  SELECT *, CASE WHEN b IS NULL OR isnan(b) OR b = 0 OR close IS NULL OR isnan(close) THEN NULL ELSE close / b - 1 END AS price_trend
  FROM (SELECT *, lag(close, 6) OVER (PARTITION BY asset ORDER BY hour) AS b FROM combined))"""

VOLUME_BURSTS_SQL = _with(POSTS, CATALOG, MATCHES, SCORES, SCORED, KLINES, COMBINED) + """
SELECT asset, hour, mentions, z AS mentions_zscore, coalesce(z >= 2.0, false) AS volume_burst
FROM (
  SELECT asset, hour, mentions,
         CASE WHEN n = 24 AND sd <> 0 THEN (mentions - mu) / sd END AS z
  FROM (
    SELECT asset, hour, mentions,
           count(mentions) OVER w AS n, avg(mentions) OVER w AS mu, stddev_samp(mentions) OVER w AS sd
    FROM combined
    WINDOW w AS (PARTITION BY asset ORDER BY hour ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)))"""

COORDINATED_TIMING_SQL = _with(POSTS, CATALOG, MATCHES) + f"""
SELECT asset, {EPOCH} + to_microseconds(epoch_us(created_at) - epoch_us(created_at) % 600000000) AS bin_start,
       count(*) AS post_count, list_sort(list(post_id)) AS post_ids
FROM members GROUP BY ALL HAVING count(*) >= 3"""

PAIR_MEASURES = """
  CASE WHEN count_if(v) >= 2 AND stddev_samp(CASE WHEN v THEN x END) * stddev_samp(CASE WHEN v THEN y END) <> 0
       THEN covar_samp(CASE WHEN v THEN x END, CASE WHEN v THEN y END)
            / (stddev_samp(CASE WHEN v THEN x END) * stddev_samp(CASE WHEN v THEN y END)) END AS correlation,
  CASE WHEN count_if(v) >= 2 THEN avg(CASE WHEN v AND x <> 0 THEN CAST((x > 0) = (y > 0) AS DOUBLE) END) END AS hit_rate,
  CAST(count_if(v) AS BIGINT) AS sample_size"""

MIN_MENTIONS_SWEEP_SQL = _with(POSTS, CATALOG, MATCHES, SCORES, SCORED, KLINES, COMBINED) + f""",
ret AS (
  SELECT asset, hour, mentions, average_sentiment AS x,
         CASE WHEN close IS NULL OR isnan(close) OR close = 0 OR c1 IS NULL OR isnan(c1) THEN NULL ELSE c1 / close - 1 END AS y
  FROM (SELECT *, lead(close, 1) OVER (PARTITION BY asset ORDER BY hour) AS c1 FROM combined)),
grid AS (
  SELECT asset, CAST(m AS INTEGER) AS min_mentions, x, y,
         (mentions >= m AND x IS NOT NULL AND y IS NOT NULL) AS v
  FROM ret, range(1, 11) t(m))
SELECT asset, min_mentions, {PAIR_MEASURES}
FROM grid GROUP BY asset, min_mentions"""

COMPACT_HISTORY_SQL = """
WITH parsed AS (
  SELECT snapshot_key, regexp_extract(snapshot_key, '^sentiment/([^/]+)/', 1) AS asset,
         strptime(regexp_extract(snapshot_key, '_([0-9]{8}T[0-9]{6}Z)\\.csv$', 1), '%Y%m%dT%H%M%SZ') AS written_at,
         CAST(hour AS TIMESTAMPTZ) AS hour,
         CASE WHEN lower(CAST(open AS VARCHAR)) = 'nan' THEN NULL ELSE open END AS open,
         CASE WHEN lower(CAST(high AS VARCHAR)) = 'nan' THEN NULL ELSE high END AS high,
         CASE WHEN lower(CAST(low AS VARCHAR)) = 'nan' THEN NULL ELSE low END AS low,
         CASE WHEN lower(CAST(close AS VARCHAR)) = 'nan' THEN NULL ELSE close END AS close,
         CASE WHEN lower(CAST(volume AS VARCHAR)) = 'nan' THEN NULL ELSE volume END AS volume,
         number_of_trades,
         CASE WHEN lower(CAST(average_sentiment AS VARCHAR)) = 'nan' THEN NULL ELSE average_sentiment END AS average_sentiment,
         CAST(CASE WHEN lower(CAST(mentions AS VARCHAR)) = 'nan' THEN NULL ELSE mentions END AS BIGINT) AS mentions,
         CASE WHEN lower(CAST(average_confidence AS VARCHAR)) = 'nan' THEN NULL ELSE average_confidence END AS average_confidence
  FROM sentiment_snapshots)
SELECT asset, hour, open, high, low, close, volume, number_of_trades, average_sentiment, mentions, average_confidence, snapshot_key
FROM (SELECT *, row_number() OVER (PARTITION BY asset, hour ORDER BY written_at DESC, snapshot_key DESC) AS rn FROM parsed)
WHERE rn = 1"""

ASSET_CATALOG_SQL = _with(CATALOG) + """
SELECT c.asset, k.symbol, k.trading_pair, c.subreddit, CAST(c.subreddit_pos AS INTEGER) AS subreddit_pos,
       c.search_term, CAST(c.term_pos AS INTEGER) AS term_pos
FROM cat c JOIN coins k USING (asset)"""

NORMALIZE_POSTS_SQL = f"""
SELECT id AS post_id, subreddit, title, selftext AS body, num_comments,
       {EPOCH} + to_microseconds(CAST(round(created_utc * 1000000) AS BIGINT)) AS created_at,
       'https://reddit.com' || permalink AS reddit_url, url AS external_url, fetched_at
FROM raw_posts"""

POST_INGEST_SQL = _with(POSTS) + """,
landings AS (SELECT id AS post_id, min(fetched_at) AS first_fetched_at, count(*) AS landings FROM raw_posts
             WHERE id IS NOT NULL AND created_utc IS NOT NULL AND lower(CAST(created_utc AS VARCHAR)) <> 'nan' AND fetched_at IS NOT NULL GROUP BY id)
SELECT p.post_id, p.subreddit, p.title, p.body, p.num_comments, p.created_at, p.reddit_url, p.external_url,
       l.first_fetched_at, p.fetched_at, l.landings
FROM posts p JOIN landings l USING (post_id)"""

LABEL_SCORE_SQL = """
SELECT post_id, model, scored_at, label,
       CAST(CASE lower(label) WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 WHEN 'neutral' THEN 0 END AS INTEGER) AS sentiment_score
FROM classifier_outputs"""

CLASSIFIER_LABEL_AUDIT_SQL = """
SELECT model, label, count(*) AS rows,
       CAST(CASE lower(label) WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 WHEN 'neutral' THEN 0 END AS INTEGER) AS mapped_score,
       count(error) AS with_error, count_if(coalesce(lower(CAST(confidence AS VARCHAR)) = 'nan', false)) AS nan_confidence
FROM (SELECT DISTINCT ON (model, post_id, scored_at) * FROM classifier_outputs)
GROUP BY model, label"""

COMPOSE_TEXT_SQL = _with(POSTS) + """
SELECT post_id, t AS text, left(t, 512) AS text_512, left(t, 2000) AS text_2000
FROM (SELECT post_id, coalesce(title, '') || ' ' || coalesce(body, '') AS t FROM posts)"""

HOUR_BUCKET_SQL = _with(POSTS) + f"""
SELECT post_id, created_at, h AS hour, strftime(timezone('America/New_York', h), '%Y-%m-%d %I:%M %p') AS hour_label
FROM (SELECT post_id, created_at, {ny_floor('created_at')} AS h FROM posts)"""

SEARCH_POSTS_SQL = _with(POSTS, CATALOG) + f""",
m AS (
  SELECT c.asset, c.subreddit, c.search_term, p.post_id, p.created_at
  FROM posts p JOIN cat c ON p.subreddit = c.subreddit
  WHERE contains({NORM_TEXT}, {NORM_TERM})
    AND epoch_us(p.created_at) >= epoch_us(TIMESTAMPTZ '2024-12-31 00:00:00+00') - 30 * 86400000000
    AND epoch_us(p.created_at) <= epoch_us(TIMESTAMPTZ '2024-12-31 00:00:00+00'))
SELECT * FROM (
  SELECT asset, subreddit, search_term, post_id, created_at,
         CAST(row_number() OVER (PARTITION BY asset, subreddit, search_term ORDER BY created_at DESC, post_id) AS INTEGER) AS rank
  FROM m) WHERE rank <= 100"""

TERM_MENTION_COUNTS_SQL = _with(POSTS, CATALOG, MATCHES) + """
SELECT asset, search_term, day, count(DISTINCT post_id) AS posts,
       count(DISTINCT CASE WHEN coalesce(length(body), 0) > 0 THEN post_id END) AS with_body
FROM (SELECT asset, search_term, post_id, body, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(created_at) / 86400000000) AS INTEGER) AS DATE) AS day FROM matches)
GROUP BY asset, search_term, day"""

LATEST_CANDLES_SQL = _with(KLINES) + """
SELECT asset, open_time, close, volume, fetched_at, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY asset ORDER BY open_time DESC) AS rank FROM candles WHERE interval = '1h')
WHERE rank <= 100"""

CANDLE_REVISIONS_SQL = _with(KLINES) + """
SELECT asset, interval, open_time, count(*) AS fetches,
       arg_min({'c': close}, (fetched_at, payload_id)).c AS first_close, min(fetched_at) AS first_fetched_at,
       arg_max({'c': close}, (fetched_at, payload_id)).c AS last_close, max(fetched_at) AS last_fetched_at,
       arg_max({'c': close}, (fetched_at, payload_id)).c - arg_min({'c': close}, (fetched_at, payload_id)).c AS close_change
FROM decoded WHERE asset IS NOT NULL
GROUP BY asset, interval, open_time
HAVING count(DISTINCT (close, volume)) >= 2"""

CANDLE_GAP_REPORT_SQL = _with(KLINES) + f"""
SELECT asset, open_time + INTERVAL 1 HOUR AS gap_start, nxt - INTERVAL 1 HOUR AS gap_end,
       CAST((epoch_us(nxt) - epoch_us(open_time)) // 3600000000 - 1 AS BIGINT) AS missing_hours
FROM (SELECT asset, open_time, lead(open_time) OVER (PARTITION BY asset ORDER BY open_time) AS nxt FROM candles WHERE interval = '1h')
WHERE epoch_us(nxt) - epoch_us(open_time) > 3600000000"""

SNAP_PARSED = """
parsed AS (
  SELECT snapshot_key, regexp_extract(snapshot_key, '^sentiment/([^/]+)/', 1) AS asset,
         CAST(strptime(regexp_extract(snapshot_key, '_([0-9]{8}T[0-9]{6}Z)\\.csv$', 1), '%Y%m%dT%H%M%SZ') AS TIMESTAMP) AT TIME ZONE 'UTC' AS written_at,
         CAST(hour AS TIMESTAMPTZ) AS hour,
         CASE WHEN lower(CAST(open AS VARCHAR)) = 'nan' THEN NULL ELSE open END AS open,
         CASE WHEN lower(CAST(high AS VARCHAR)) = 'nan' THEN NULL ELSE high END AS high,
         CASE WHEN lower(CAST(low AS VARCHAR)) = 'nan' THEN NULL ELSE low END AS low,
         CASE WHEN lower(CAST(close AS VARCHAR)) = 'nan' THEN NULL ELSE close END AS close,
         CASE WHEN lower(CAST(volume AS VARCHAR)) = 'nan' THEN NULL ELSE volume END AS volume,
         number_of_trades,
         CASE WHEN lower(CAST(average_sentiment AS VARCHAR)) = 'nan' THEN NULL ELSE average_sentiment END AS average_sentiment,
         CAST(CASE WHEN lower(CAST(mentions AS VARCHAR)) = 'nan' THEN NULL ELSE mentions END AS BIGINT) AS mentions,
         CASE WHEN lower(CAST(average_confidence AS VARCHAR)) = 'nan' THEN NULL ELSE average_confidence END AS average_confidence
  FROM sentiment_snapshots),
hist AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY asset, hour ORDER BY written_at DESC, snapshot_key DESC) AS rn FROM parsed)
  WHERE rn = 1)"""

READ_SNAPSHOTS_SQL = _with(SNAP_PARSED) + """
SELECT snapshot_key, asset, written_at, hour, close, average_sentiment, mentions, average_confidence FROM parsed"""

SNAPSHOT_REVISIONS_SQL = _with(SNAP_PARSED) + """
SELECT asset, hour, snapshots, f.k AS first_key, l.k AS last_key, f.c AS first_close, l.c AS last_close,
       f.s AS first_sentiment, l.s AS last_sentiment, f.m AS first_mentions, l.m AS last_mentions
FROM (
  SELECT asset, hour, count(*) AS snapshots,
         arg_min({'k': snapshot_key, 'c': close, 's': average_sentiment, 'm': mentions}, (written_at, snapshot_key)) AS f,
         arg_max({'k': snapshot_key, 'c': close, 's': average_sentiment, 'm': mentions}, (written_at, snapshot_key)) AS l
  FROM parsed GROUP BY asset, hour
  HAVING count(*) >= 2 AND count(DISTINCT (close, average_sentiment, mentions)) >= 2)"""

HISTORY_COVERAGE_SQL = _with(SNAP_PARSED) + """
SELECT asset, count(*) AS total_hours, count_if(coalesce(mentions > 0, false)) AS hours_with_mentions,
       min(hour) AS first_hour, max(hour) AS last_hour
FROM hist GROUP BY asset"""

HISTORY_BACKTEST_SQL = _with(SNAP_PARSED) + f""",
ret AS (
  SELECT asset, average_sentiment AS x, mentions,
         CASE WHEN close IS NULL OR close = 0 OR c1 IS NULL THEN NULL ELSE c1 / close - 1 END AS y
  FROM (SELECT *, lead(close, 1) OVER (PARTITION BY asset ORDER BY hour) AS c1 FROM hist)),
v AS (SELECT asset, x, y, (coalesce(mentions, 0) >= 1 AND x IS NOT NULL AND y IS NOT NULL) AS v FROM ret),
card AS (SELECT asset, 'finbert_baseline' AS source, {PAIR_MEASURES} FROM v GROUP BY asset),
cov AS (SELECT asset, count(*) AS total_hours, count_if(coalesce(mentions > 0, false)) AS hours_with_mentions FROM hist GROUP BY asset)
SELECT asset, source, correlation, hit_rate, sample_size, CAST(1 AS INTEGER) AS rank, total_hours, hours_with_mentions
FROM card JOIN cov USING (asset)"""

HISTORY_SIGNAL_REPORT_SQL = _with(SNAP_PARSED) + """,
h AS (SELECT asset, hour, close, coalesce(average_sentiment, 0.0) AS average_sentiment, CAST(coalesce(mentions, 0) AS BIGINT) AS mentions FROM hist),
s AS (
  SELECT *,
         CASE WHEN b IS NULL OR b = 0 OR close IS NULL THEN NULL ELSE close / b - 1 END AS price_trend,
         CASE WHEN n = 24 AND sd <> 0 THEN (mentions - mu) / sd END AS z
  FROM (SELECT *, lag(close, 6) OVER (PARTITION BY asset ORDER BY hour) AS b,
               count(mentions) OVER w AS n, avg(mentions) OVER w AS mu, stddev_samp(mentions) OVER w AS sd
        FROM h WINDOW w AS (PARTITION BY asset ORDER BY hour ROWS BETWEEN 23 PRECEDING AND CURRENT ROW))),
f AS (
  SELECT asset, hour, close, average_sentiment, mentions,
         coalesce(price_trend IS NOT NULL AND sign(average_sentiment) <> sign(price_trend)
                  AND abs(average_sentiment) >= 0.15 AND abs(price_trend) >= 0.005, false) AS sentiment_price_divergence,
         coalesce(z >= 2.0, false) AS volume_burst
  FROM s)
SELECT *, sum(CAST(sentiment_price_divergence AS BIGINT)) OVER (PARTITION BY asset) AS divergence_hours,
          sum(CAST(volume_burst AS BIGINT)) OVER (PARTITION BY asset) AS burst_hours
FROM f QUALIFY sentiment_price_divergence OR volume_burst"""

# The persona panel in panel order, as in the landed personas table.
PERSONA_KEYS = [
    "diamond_hands_maximalist",
    "doomer_bear",
    "quant_analyst",
    "degen_gambler",
    "institutional_skeptic",
    "newbie_retail",
    "conspiracy_theorist",
    "influencer_hype",
    "regulatory_hawk",
    "contrarian",
]

_REPLY_OK = """coalesce(CASE WHEN status = 'succeeded' AND json_valid(reply) THEN
              json_type(reply) = 'OBJECT' AND json_type(reply, '$.sentiment') = 'VARCHAR'
              AND (reply ->> '$.sentiment') IN ('positive', 'negative', 'neutral')
              AND json_type(reply, '$.reasoning') = 'VARCHAR' END, false)"""

REPLIES = f"""
latest_replies AS (
  SELECT post_id, persona_key, status, reply FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, persona_key ORDER BY replied_at DESC, status DESC, reply DESC NULLS LAST) AS rn
    FROM persona_replies) WHERE rn = 1),
valid_replies AS (
  SELECT post_id, persona_key,
         CASE WHEN ok THEN reply ->> '$.sentiment' END AS sentiment,
         CASE WHEN ok THEN reply ->> '$.reasoning' END AS reasoning,
         CASE WHEN ok THEN CASE reply ->> '$.sentiment' WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END END AS score
  FROM (SELECT *, {_REPLY_OK} AS ok FROM latest_replies)),
wide0 AS (
  SELECT post_id, {", ".join(
      f"max(CASE WHEN persona_key = '{p}' THEN sentiment END) AS {p}_sentiment, "
      f"CAST(max(CASE WHEN persona_key = '{p}' THEN score END) AS INTEGER) AS {p}_score, "
      f"max(CASE WHEN persona_key = '{p}' THEN reasoning END) AS {p}_reasoning" for p in PERSONA_KEYS)}
  FROM valid_replies GROUP BY post_id),
wide AS (
  SELECT *, CAST(CASE WHEN {" AND ".join(f"{p}_score IS NOT NULL" for p in PERSONA_KEYS)}
                      THEN greatest({", ".join(f"{p}_score" for p in PERSONA_KEYS)}) - least({", ".join(f"{p}_score" for p in PERSONA_KEYS)}) END AS INTEGER) AS persona_divergence
  FROM wide0)"""

PERSONA_REPLY_INGEST_SQL = _with(REPLIES) + "\nSELECT * FROM wide"

PERSONA_DIVERGENCE_SQL = _with(REPLIES) + f"""
SELECT post_id,
       CAST({" + ".join(f"CAST({p}_score IS NOT NULL AS INTEGER)" for p in PERSONA_KEYS)} AS INTEGER) AS valid_personas,
       CAST(greatest({", ".join(f"{p}_score" for p in PERSONA_KEYS)}) AS INTEGER) AS max_score,
       CAST(least({", ".join(f"{p}_score" for p in PERSONA_KEYS)}) AS INTEGER) AS min_score,
       persona_divergence
FROM wide"""

PERSONA_AGREEMENT_SQL = _with(REPLIES) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS persona_a, '{b}' AS persona_b, count_if({a}_score IS NOT NULL AND {b}_score IS NOT NULL) AS both_scored,
       count_if({a}_score IS NOT NULL AND {b}_score IS NOT NULL AND {a}_score = {b}_score) AS agreements,
       CASE WHEN count_if({a}_score IS NOT NULL AND {b}_score IS NOT NULL) > 0
            THEN count_if({a}_score IS NOT NULL AND {b}_score IS NOT NULL AND {a}_score = {b}_score) / count_if({a}_score IS NOT NULL AND {b}_score IS NOT NULL) END AS agreement_rate
FROM wide"""
    for i, a in enumerate(PERSONA_KEYS) for b in PERSONA_KEYS[i + 1:])

REPLY_FAILURE_REPORT_SQL = _with(REPLIES) + f""",
d AS (SELECT DISTINCT ON (post_id, persona_key, replied_at) * FROM persona_replies),
per AS (SELECT persona_key, count(*) AS replies, count_if(status <> 'succeeded') AS errored,
               count_if(status = 'succeeded' AND NOT {_REPLY_OK}) AS invalid FROM d GROUP BY persona_key),
retried AS (SELECT persona_key, count_if(k > 1) AS retried_posts, count(*) AS posts_with_rows
            FROM (SELECT persona_key, post_id, count(DISTINCT replied_at) AS k FROM d GROUP BY ALL) GROUP BY persona_key),
nulls AS (SELECT persona_key, count_if(score IS NULL) AS null_with_rows FROM valid_replies GROUP BY persona_key),
total AS (SELECT count(DISTINCT post_id) AS n FROM persona_replies)
SELECT p.persona_key, CAST(coalesce(replies, 0) AS BIGINT) AS replies, CAST(coalesce(errored, 0) AS BIGINT) AS errored,
       CAST(coalesce(invalid, 0) AS BIGINT) AS invalid, CAST(coalesce(retried_posts, 0) AS BIGINT) AS retried_posts,
       CAST(n - coalesce(posts_with_rows, 0) AS BIGINT) AS missing_posts,
       CAST(n - coalesce(posts_with_rows, 0) + coalesce(null_with_rows, 0) AS BIGINT) AS null_scores
FROM personas p LEFT JOIN per USING (persona_key) LEFT JOIN retried USING (persona_key) LEFT JOIN nulls USING (persona_key), total"""

PERSONA_POSTS = """
pp AS (SELECT s.*, w.* EXCLUDE (post_id) FROM scored s JOIN wide w USING (post_id)),
hp AS (
  SELECT asset, hour, """ + ", ".join(f"avg({p}_score) AS {p}_avg_score" for p in PERSONA_KEYS) + """,
         avg(persona_divergence) AS persona_divergence_avg, count(post_id) AS mentions
  FROM pp GROUP BY asset, hour)"""

HOURLY_PERSONAS_SQL = _with(POSTS, CATALOG, MATCHES, SCORES, SCORED, REPLIES, PERSONA_POSTS) + "\nSELECT * FROM hp"

RETURNS = """
ret AS (
  SELECT *, CASE WHEN close IS NULL OR isnan(close) OR close = 0 OR c1 IS NULL OR isnan(c1) THEN NULL ELSE c1 / close - 1 END AS forward_return
  FROM (SELECT *, lead(close, 1) OVER (PARTITION BY asset ORDER BY hour) AS c1 FROM combined)),
mrp AS (
  SELECT r.asset, r.hour, r.close, r.average_sentiment, r.mentions, r.forward_return,
         """ + ", ".join(f"h.{p}_avg_score" for p in PERSONA_KEYS) + """, h.persona_divergence_avg
  FROM ret r LEFT JOIN hp h ON h.asset = r.asset AND h.hour = r.hour)"""

_ALL = (POSTS, CATALOG, MATCHES, SCORES, SCORED, KLINES, COMBINED, REPLIES, PERSONA_POSTS, RETURNS)

MERGE_RETURNS_PERSONAS_SQL = _with(*_ALL) + "\nSELECT * FROM mrp"

SCORECARD = """,
long AS (
  SELECT asset, 'finbert_baseline' AS source, average_sentiment AS x, forward_return AS y, mentions FROM mrp
  """ + "\n  ".join(
    f"UNION ALL SELECT asset, '{p}', {p}_avg_score, forward_return, mentions FROM mrp WHERE asset IN (SELECT asset FROM pp)"
    for p in PERSONA_KEYS) + """),
card AS (
  SELECT asset, source, """ + PAIR_MEASURES + """
  FROM (SELECT *, (coalesce(mentions, 0) >= 1 AND x IS NOT NULL AND y IS NOT NULL) AS v FROM long)
  GROUP BY asset, source)"""

PREDICTIVENESS_SQL = _with(*_ALL) + SCORECARD + "\nSELECT * FROM card"

RANK_SOURCES_SQL = _with(*_ALL) + SCORECARD + """
SELECT *, CAST(row_number() OVER (PARTITION BY asset ORDER BY correlation DESC NULLS LAST, source) AS INTEGER) AS rank FROM card"""

MULTI_HORIZON_PREDICTIVENESS_SQL = _with(POSTS, CATALOG, MATCHES, SCORES, SCORED, KLINES, COMBINED) + """,
leads AS (
  SELECT asset, mentions, average_sentiment AS x, close AS c0, """ + ", ".join(
    f"lead(close, {h}) OVER (PARTITION BY asset ORDER BY hour) AS c{h}" for h in range(1, 25)) + """
  FROM combined),
long AS (
  """ + "\n  UNION ALL ".join(
    f"SELECT asset, {h} AS horizon, mentions, x, CASE WHEN c0 IS NULL OR isnan(c0) OR c0 = 0 OR c{h} IS NULL OR isnan(c{h}) THEN NULL ELSE c{h} / c0 - 1 END AS y FROM leads"
    for h in range(1, 25)) + """)
SELECT asset, CAST(horizon AS INTEGER) AS horizon, """ + PAIR_MEASURES + """
FROM (SELECT *, (coalesce(mentions, 0) >= 1 AND x IS NOT NULL AND y IS NOT NULL) AS v FROM long)
GROUP BY asset, horizon"""

WALK_FORWARD_PREDICTIVENESS_SQL = _with(POSTS, CATALOG, MATCHES, SCORES, SCORED, KLINES, COMBINED) + """,
ret AS (
  SELECT asset, mentions, average_sentiment AS x,
         date_trunc('month', CAST(DATE '1970-01-01' + CAST(floor(epoch_us(hour) / 86400000000) AS INTEGER) AS DATE)) AS row_month,
         CASE WHEN close IS NULL OR isnan(close) OR close = 0 OR c1 IS NULL OR isnan(c1) THEN NULL ELSE c1 / close - 1 END AS y
  FROM (SELECT *, lead(close, 1) OVER (PARTITION BY asset ORDER BY hour) AS c1 FROM combined)),
months AS (SELECT DISTINCT asset, row_month AS month FROM ret)
SELECT m.asset, CAST(m.month AS DATE) AS month, """ + PAIR_MEASURES + """
FROM months m JOIN (SELECT *, (coalesce(mentions, 0) >= 1 AND x IS NOT NULL AND y IS NOT NULL) AS v FROM ret) r
  ON r.asset = m.asset AND r.row_month <= m.month
GROUP BY m.asset, m.month"""

SIGNALS = """,
sig AS (
  SELECT *,
         coalesce(price_trend IS NOT NULL AND sign(average_sentiment) <> sign(price_trend)
                  AND abs(average_sentiment) >= 0.15 AND abs(price_trend) >= 0.005, false) AS sentiment_price_divergence,
         coalesce(z >= 2.0, false) AS volume_burst
  FROM (
    SELECT *,
           CASE WHEN b IS NULL OR isnan(b) OR b = 0 OR close IS NULL OR isnan(close) THEN NULL ELSE close / b - 1 END AS price_trend,
           CASE WHEN n = 24 AND sd <> 0 THEN (mentions - mu) / sd END AS z
    FROM (SELECT *, lag(close, 6) OVER (PARTITION BY asset ORDER BY hour) AS b,
                 count(mentions) OVER w AS n, avg(mentions) OVER w AS mu, stddev_samp(mentions) OVER w AS sd
          FROM combined WINDOW w AS (PARTITION BY asset ORDER BY hour ROWS BETWEEN 23 PRECEDING AND CURRENT ROW))))"""

_COMB = (POSTS, CATALOG, MATCHES, SCORES, SCORED, KLINES, COMBINED)

FLAGGED_HOURS_SQL = _with(*_COMB) + SIGNALS + """
SELECT asset, hour, close, average_sentiment, mentions, sentiment_price_divergence, volume_burst FROM sig
WHERE sentiment_price_divergence OR volume_burst"""

SIGNAL_COUNTS_SQL = _with(*_COMB) + SIGNALS + """
SELECT asset, count(*) AS hours, count_if(sentiment_price_divergence) AS divergence_hours, count_if(volume_burst) AS burst_hours
FROM sig GROUP BY asset"""

SIGNAL_THRESHOLD_SWEEP_SQL = _with(*_COMB) + SIGNALS + """
SELECT asset, 'burst' AS kind, t AS threshold, count_if(coalesce(z >= t, false)) AS flagged_hours
FROM sig, (SELECT unnest([1.5, 2.0, 2.5, 3.0, 3.5, 4.0]) AS t) GROUP BY asset, t
UNION ALL
SELECT asset, 'divergence', t, count_if(coalesce(price_trend IS NOT NULL AND sign(average_sentiment) <> sign(price_trend)
                                          AND abs(average_sentiment) >= t AND abs(price_trend) >= 0.005, false))
FROM sig, (SELECT unnest([0.05, 0.10, 0.15, 0.20, 0.30]) AS t) GROUP BY asset, t"""

SENTIMENT_ROLLUP_SQL = _with(*_COMB) + """,
d AS (SELECT *, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(hour) / 86400000000) AS INTEGER) AS DATE) AS day FROM combined)
SELECT asset, day, count(*) AS hours, CAST(sum(mentions) AS BIGINT) AS mentions,
       CASE WHEN sum(mentions) <> 0 THEN sum(average_sentiment * mentions) / sum(mentions) END AS weighted_sentiment,
       arg_min({'c': close}, hour).c AS close_first, arg_max({'c': close}, hour).c AS close_last
FROM d GROUP BY GROUPING SETS ((asset, day), (asset))"""

LATE_POST_RESTATEMENT_SQL = _with(POSTS, CATALOG, MATCHES, SCORES, SCORED) + """,
firsts AS (SELECT id AS post_id, min(fetched_at) AS first_fetched_at FROM raw_posts GROUP BY id),
g AS (
  SELECT asset, hour,
         count_if(on_time) AS early_mentions, count(post_id) AS final_mentions,
         avg(CASE WHEN on_time THEN sentiment_score END) AS early_sentiment, avg(sentiment_score) AS final_sentiment,
         avg(CASE WHEN on_time THEN confidence END) AS early_confidence, avg(confidence) AS final_confidence
  FROM (SELECT s.*, (epoch_us(f.first_fetched_at) - epoch_us(s.created_at)) <= 86400000000 AS on_time
        FROM scored s JOIN firsts f USING (post_id))
  GROUP BY asset, hour)
SELECT asset, hour, CAST(early_mentions AS BIGINT) AS early_mentions, CAST(final_mentions AS BIGINT) AS final_mentions,
       early_sentiment, final_sentiment, CAST(final_mentions - early_mentions AS BIGINT) AS late_posts
FROM g
WHERE early_mentions <> final_mentions OR early_sentiment IS DISTINCT FROM final_sentiment
   OR early_confidence IS DISTINCT FROM final_confidence"""

FIRST_POSTS = f"""
posts AS (
  SELECT post_id, subreddit, title, body, created_at, fetched_at FROM (
    SELECT id AS post_id, subreddit, title, selftext AS body,
           {EPOCH} + to_microseconds(CAST(round(created_utc * 1000000) AS BIGINT)) AS created_at, fetched_at,
           row_number() OVER (PARTITION BY id ORDER BY fetched_at ASC, num_comments ASC, title ASC, selftext ASC) AS rn
    FROM raw_posts) WHERE rn = 1)"""

LANDING_LATENCY_SQL = _with(FIRST_POSTS, CATALOG, MATCHES) + """,
lags AS (SELECT asset, subreddit, post_id, (epoch_us(fetched_at) - epoch_us(created_at)) / 1000000.0 AS lag FROM members),
ranked AS (SELECT *, row_number() OVER (PARTITION BY asset, subreddit ORDER BY lag, post_id) AS rn,
                  count(*) OVER (PARTITION BY asset, subreddit) AS n FROM lags)
SELECT asset, subreddit, count(*) AS posts, max(CASE WHEN rn = (n - 1) // 2 + 1 THEN lag END) AS median_lag_seconds,
       count_if(lag > 259200) AS late_posts, max(lag) AS max_lag_seconds
FROM ranked GROUP BY asset, subreddit"""

TOP_DISCUSSED_POSTS_SQL = _with(POSTS, CATALOG, MATCHES) + """
SELECT * FROM (
  SELECT asset, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(created_at) / 86400000000) AS INTEGER) AS DATE) AS day,
         CAST(row_number() OVER (PARTITION BY asset, CAST(floor(epoch_us(created_at) / 86400000000) AS INTEGER)
                                 ORDER BY num_comments DESC, post_id) AS INTEGER) AS rank,
         post_id, title, num_comments
  FROM members) WHERE rank <= 10"""

LIVE_SIGNAL_REPORT_SQL = _with(*_COMB) + SIGNALS + f"""
SELECT 'hour' AS kind, asset, hour, sentiment_price_divergence, volume_burst, CAST(NULL AS BIGINT) AS post_count, CAST(NULL AS VARCHAR[]) AS post_ids
FROM sig WHERE sentiment_price_divergence OR volume_burst
UNION ALL
SELECT 'cluster', asset, {EPOCH} + to_microseconds(epoch_us(created_at) - epoch_us(created_at) % 600000000), NULL, NULL,
       count(*), list_sort(list(post_id))
FROM members GROUP BY asset, {EPOCH} + to_microseconds(epoch_us(created_at) - epoch_us(created_at) % 600000000) HAVING count(*) >= 3"""

PERSONA_BASELINE_CORRELATION_SQL = _with(POSTS, CATALOG, MATCHES, SCORES, SCORED, REPLIES, PERSONA_POSTS) + """,
hs AS (SELECT asset, hour, avg(sentiment_score) AS y FROM scored GROUP BY asset, hour),
long AS (
  """ + "\n  UNION ALL ".join(
    f"SELECT hp.asset, '{p}' AS persona, hp.{p}_avg_score AS x, hs.y FROM hp JOIN hs USING (asset, hour)" for p in PERSONA_KEYS) + """)
SELECT asset, persona, correlation, hit_rate AS sign_agreement, sample_size FROM (
  SELECT asset, persona, """ + PAIR_MEASURES + """
  FROM (SELECT *, (x IS NOT NULL AND y IS NOT NULL) AS v FROM long) GROUP BY asset, persona)"""

FORUM_PREDICTIVENESS_SQL = _with(*_COMB) + """,
ret AS (
  SELECT asset, hour, CASE WHEN close IS NULL OR isnan(close) OR close = 0 OR c1 IS NULL OR isnan(c1) THEN NULL ELSE c1 / close - 1 END AS y
  FROM (SELECT *, lead(close, 1) OVER (PARTITION BY asset ORDER BY hour) AS c1 FROM combined)),
pf AS (SELECT asset, subreddit, hour, avg(sentiment_score) AS x, count(post_id) AS m FROM scored GROUP BY ALL)
SELECT asset, subreddit, """ + PAIR_MEASURES + """
FROM (SELECT pf.*, ret.y, (m >= 1 AND x IS NOT NULL AND y IS NOT NULL) AS v FROM pf JOIN ret USING (asset, hour))
GROUP BY asset, subreddit"""

SIGNAL_FORWARD_RETURNS_SQL = _with(*_COMB) + SIGNALS + """,
r AS (SELECT *, CASE WHEN close IS NULL OR isnan(close) OR close = 0 OR c1 IS NULL OR isnan(c1) THEN NULL ELSE c1 / close - 1 END AS fr
      FROM (SELECT *, lead(close, 1) OVER (PARTITION BY asset ORDER BY hour) AS c1 FROM sig))
SELECT asset, 'divergence' AS kind, count(fr) FILTER (WHERE sentiment_price_divergence) AS hours,
       avg(fr) FILTER (WHERE sentiment_price_divergence) AS mean_forward_return FROM r GROUP BY asset
UNION ALL
SELECT asset, 'burst', count(fr) FILTER (WHERE volume_burst), avg(fr) FILTER (WHERE volume_burst) FROM r GROUP BY asset
UNION ALL
SELECT asset, 'none', count(fr) FILTER (WHERE NOT sentiment_price_divergence AND NOT volume_burst),
       avg(fr) FILTER (WHERE NOT sentiment_price_divergence AND NOT volume_burst) FROM r GROUP BY asset"""

PERSONA_PANEL_DRIFT_SQL = _with(REPLIES.replace("SELECT post_id, persona_key, status, reply FROM (", "SELECT post_id, persona_key, status, reply, replied_at FROM (")) + """,
v AS (SELECT l.persona_key, l.replied_at, r.sentiment FROM latest_replies l JOIN valid_replies r USING (post_id, persona_key) WHERE r.sentiment IS NOT NULL)
SELECT persona_key, date_trunc('month', CAST(DATE '1970-01-01' + CAST(floor(epoch_us(replied_at) / 86400000000) AS INTEGER) AS DATE)) AS month,
       count(*) AS replies,
       count_if(sentiment = 'positive') / count(*) AS positive_share,
       count_if(sentiment = 'negative') / count(*) AS negative_share,
       count_if(sentiment = 'neutral') / count(*) AS neutral_share
FROM v GROUP BY ALL"""

BURST_CLUSTER_OVERLAP_SQL = _with(*_COMB) + SIGNALS + f""",
bins AS (
  SELECT asset, {ny_floor(EPOCH + " + to_microseconds(epoch_us(created_at) - epoch_us(created_at) % 600000000)")} AS hour, count(*) AS bins
  FROM (SELECT asset, {EPOCH} + to_microseconds(epoch_us(created_at) - epoch_us(created_at) % 600000000) AS b, created_at FROM members) m
  GROUP BY asset, b, hour HAVING count(*) >= 3),
per_hour AS (SELECT asset, hour, count(*) AS bins FROM bins GROUP BY asset, hour),
j AS (SELECT s.asset, s.volume_burst, coalesce(p.bins, 0) AS bins FROM sig s LEFT JOIN per_hour p USING (asset, hour))
SELECT asset, count_if(volume_burst) AS burst_hours, count_if(volume_burst AND bins > 0) AS burst_hours_with_bins,
       CAST(sum(bins) AS BIGINT) AS bins, CAST(sum(CASE WHEN volume_burst THEN bins ELSE 0 END) AS BIGINT) AS bins_in_burst_hours
FROM j GROUP BY asset"""

SIGNAL_REPORT_SQL = _with(*_COMB) + SIGNALS + f""",
live AS (
  SELECT 'hour' AS kind, asset, hour, sentiment_price_divergence, volume_burst, CAST(NULL AS BIGINT) AS post_count, CAST(NULL AS VARCHAR[]) AS post_ids
  FROM sig WHERE sentiment_price_divergence OR volume_burst
  UNION ALL
  SELECT 'cluster', asset, {EPOCH} + to_microseconds(epoch_us(created_at) - epoch_us(created_at) % 600000000), NULL, NULL,
         count(*), list_sort(list(post_id))
  FROM members GROUP BY asset, {EPOCH} + to_microseconds(epoch_us(created_at) - epoch_us(created_at) % 600000000) HAVING count(*) >= 3),
totals AS (SELECT asset, count_if(sentiment_price_divergence) AS divergence_hours, count_if(volume_burst) AS burst_hours FROM sig GROUP BY asset)
SELECT live.*, totals.divergence_hours, totals.burst_hours FROM live LEFT JOIN totals USING (asset)"""

POST_STREAM_INGEST_SQL = _with(POSTS) + """,
landings AS (SELECT id AS post_id, min(fetched_at) AS first_fetched_at, count(*) AS landings FROM raw_posts
             WHERE id IS NOT NULL AND created_utc IS NOT NULL AND lower(CAST(created_utc AS VARCHAR)) <> 'nan' AND fetched_at IS NOT NULL GROUP BY id)
SELECT p.post_id, p.subreddit, p.title, p.body, p.num_comments, p.created_at, l.first_fetched_at, p.fetched_at, l.landings
FROM posts p JOIN landings l USING (post_id)"""

HOURLY_HISTORY_UPSERT_SQL = _with(*_COMB) + """
SELECT asset, hour, close, average_sentiment, mentions, average_confidence FROM combined"""

PAYLOAD_QUARANTINE_SQL = "SELECT * FROM (" + PAYLOAD_VALIDATION_SQL + ") WHERE verdict <> 'ok'"

CLASSIFIER_FAILURE_REPORT_SQL = """
SELECT model, count(*) AS rows, count(error) AS with_error, count_if(label IS NULL) AS null_label,
       count_if(label IS NOT NULL AND lower(label) NOT IN ('positive', 'negative', 'neutral')) AS unknown_label
FROM (SELECT DISTINCT ON (model, post_id, scored_at) * FROM classifier_outputs)
GROUP BY model"""

# The stand-in keyword classifier: tokens of the lower-cased first 512 characters.
SCORE_SENTIMENT_SQL = _with(POSTS) + """,
t AS (
  SELECT post_id, coalesce(title, '') || ' ' || coalesce(body, '') AS text,
         regexp_split_to_array(lower(left(coalesce(title, '') || ' ' || coalesce(body, ''), 512)), '[^a-z]+') AS toks
  FROM posts),
c AS (
  SELECT post_id, text,
         len(list_filter(toks, lambda x: x IN ('and', 'with', 'for'))) AS a,
         len(list_filter(toks, lambda x: x IN ('of', 'on', 'by'))) AS b
  FROM t)
SELECT post_id, text,
       CASE WHEN a > b THEN 'positive' WHEN a < b THEN 'negative' ELSE 'neutral' END AS sentiment,
       CAST(CASE WHEN a > b THEN 1 WHEN a < b THEN -1 ELSE 0 END AS INTEGER) AS sentiment_score,
       (greatest(a, b) + 1) / (a + b + 2) AS confidence
FROM c"""

# The stand-in persona client: the keyword balance of the first 2,000
# characters plus a bias of (panel position - 1) % 3 - 1; it times out when
# (text length + panel index) is a multiple of 53.
SCORE_PERSONAS_SQL = _with(POSTS) + """,
t AS (
  SELECT post_id, left(coalesce(title, '') || ' ' || coalesce(body, ''), 2000) AS text FROM posts),
c AS (
  SELECT post_id, length(text) AS n,
         len(list_filter(regexp_split_to_array(lower(text), '[^a-z]+'), lambda x: x IN ('and', 'with', 'for'))) AS a,
         len(list_filter(regexp_split_to_array(lower(text), '[^a-z]+'), lambda x: x IN ('of', 'on', 'by'))) AS b
  FROM t),
p AS (
  SELECT c.*, """ + ", ".join(
    f"CASE WHEN (n + {i}) % 53 = 0 THEN NULL ELSE a - b + {i % 3 - 1} END AS {k}_bal" for i, k in enumerate(PERSONA_KEYS)) + """
  FROM c)
SELECT post_id, """ + ", ".join(
    f"CASE WHEN {k}_bal > 0 THEN 'positive' WHEN {k}_bal < 0 THEN 'negative' WHEN {k}_bal = 0 THEN 'neutral' END AS {k}_sentiment, "
    f"CAST(sign({k}_bal) AS INTEGER) AS {k}_score, "
    f"CASE WHEN {k}_bal IS NOT NULL THEN 'token balance ' || a || '-' || b END AS {k}_reasoning" for k in PERSONA_KEYS) + """,
       CAST(CASE WHEN """ + " AND ".join(f"{k}_bal IS NOT NULL" for k in PERSONA_KEYS) + """
            THEN greatest(""" + ", ".join(f"sign({k}_bal)" for k in PERSONA_KEYS) + """) - least(""" + ", ".join(f"sign({k}_bal)" for k in PERSONA_KEYS) + """) END AS INTEGER) AS persona_divergence
FROM p"""

# The keyword classifier scores posts without a usable landed score.
SELF_SCORING_RUN_SQL = _with(*_COMB[:5], KLINES) + f""",
own AS ({SCORE_SENTIMENT_SQL.replace(_with(POSTS) + ",", "WITH")}),
filled AS (
  SELECT s.asset, s.post_id, s.hour, s.sentiment_score IS NULL AS new,
         CASE WHEN s.sentiment_score IS NULL THEN o.sentiment_score ELSE s.sentiment_score END AS score,
         CASE WHEN s.sentiment_score IS NULL THEN o.confidence ELSE s.confidence END AS confidence
  FROM scored s JOIN own o USING (post_id)),
h AS (SELECT asset, hour, avg(score) AS score, count(*) AS mentions, count_if(new) AS new, avg(confidence) AS confidence FROM filled GROUP BY asset, hour)
SELECT c.asset, c.open_time AS hour, c.close, coalesce(h.score, 0.0) AS average_sentiment, coalesce(h.mentions, 0) AS mentions,
       coalesce(h.new, 0) AS newly_scored, coalesce(h.confidence, 0.0) AS average_confidence
FROM candles c LEFT JOIN h ON h.asset = c.asset AND h.hour = c.open_time WHERE c.interval = '1h'"""

STORED_HISTORY_BACKTEST_SQL = f"""
WITH files AS (
  SELECT split_part(snapshot_key, '/', 2) AS asset, count(DISTINCT snapshot_key) AS files, count(*) AS stored_rows
  FROM sentiment_snapshots GROUP BY 1),
card AS ({HISTORY_BACKTEST_SQL}),
flags AS (SELECT asset, any_value(divergence_hours) AS d, any_value(burst_hours) AS b FROM ({HISTORY_SIGNAL_REPORT_SQL}) GROUP BY asset)
SELECT asset, files, stored_rows, total_hours, hours_with_mentions, correlation, hit_rate, sample_size,
       coalesce(d, 0) AS divergence_hours, coalesce(b, 0) AS burst_hours
FROM files JOIN card USING (asset) LEFT JOIN flags USING (asset)"""

_FIRST_MATCHES = MATCHES.replace("matches", "first_matches").replace("members", "first_members").replace("FROM posts", "FROM first_posts")

AS_KNOWN_BACKTEST_SQL = _with(*_COMB, RETURNS.split("mrp AS")[0].rstrip(",\n"), FIRST_POSTS.replace("\nposts AS", "\nfirst_posts AS"), _FIRST_MATCHES) + f""",
usable AS (
  SELECT post_id, scored_at, CASE lower(label) WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END AS score
  FROM classifier_outputs WHERE lower(label) IN ('positive', 'negative', 'neutral')
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY scored_at, model) = 1),
known AS (SELECT m.asset, greatest(m.fetched_at, u.scored_at) AS at, u.score FROM first_members m JOIN usable u USING (post_id)),
k AS (
  SELECT r.asset, r.hour, avg(known.score) AS x, any_value(r.forward_return) AS y
  FROM ret r JOIN known ON known.asset = r.asset AND known.at >= r.open_time AND known.at < r.open_time + INTERVAL 1 HOUR
  GROUP BY r.asset, r.hour),
now AS (SELECT asset, {PAIR_MEASURES} FROM (SELECT *, y IS NOT NULL AS v FROM k) GROUP BY asset),
later AS (
  SELECT asset, {PAIR_MEASURES}
  FROM (SELECT asset, average_sentiment AS x, forward_return AS y, mentions >= 1 AND forward_return IS NOT NULL AS v FROM ret) GROUP BY asset)
SELECT l.asset, n.correlation AS known_correlation, n.hit_rate AS known_hit_rate, coalesce(n.sample_size, 0) AS known_sample_size,
       l.correlation AS hindsight_correlation, l.hit_rate AS hindsight_hit_rate, l.sample_size AS hindsight_sample_size
FROM later l LEFT JOIN now n USING (asset)"""

TRADING_RULE_BACKTEST_SQL = _with(*_ALL) + SCORECARD.replace("forward_return AS y, mentions", "forward_return AS y, mentions, hour").replace(
    "forward_return, mentions FROM", "forward_return, mentions, hour FROM"
) + """,
held AS (
  SELECT asset, source, hour, CASE WHEN x >= 0.15 THEN 1 WHEN x <= -0.15 THEN -1 ELSE 0 END AS p,
         CASE WHEN y IS NULL OR y = -1 THEN 0 ELSE y END AS r
  FROM long),
run AS (
  SELECT *, sum(p * r) OVER w AS total, p <> lag(p, 1, 0) OVER w AS traded
  FROM held WINDOW w AS (PARTITION BY asset, source ORDER BY hour)),
fall AS (SELECT *, greatest(0, max(total) OVER (PARTITION BY asset, source ORDER BY hour)) - total AS fall FROM run)
SELECT asset, source, count(*) AS hours, count_if(p <> 0) AS held_hours, count_if(traded) AS trades, sum(p * r) AS total_profit,
       max(fall) AS max_drawdown, sum(r) AS hold_profit
FROM fall GROUP BY asset, source"""

BURST_WORDS_SQL = _with(*_COMB) + SIGNALS + """,
w AS (
  SELECT asset, post_id, hour,
         unnest(list_distinct(list_filter(regexp_split_to_array(lower(text), '[^a-z0-9$]+'), lambda x: x <> ''))) AS word
  FROM scored),
total AS (SELECT asset, count(*) AS n FROM scored GROUP BY asset),
used AS (SELECT asset, word, count(*) AS all_posts FROM w GROUP BY asset, word),
here AS (SELECT w.asset, w.hour, w.word, s.mentions, count(*) AS hour_posts FROM w JOIN sig s USING (asset, hour) WHERE s.volume_burst GROUP BY ALL),
rated AS (SELECT *, hour_posts * n - all_posts * mentions AS above FROM here JOIN used USING (asset, word) JOIN total USING (asset))
SELECT asset, hour, CAST(row_number() OVER (PARTITION BY asset, hour ORDER BY above DESC, word) AS INTEGER) AS rank, word, hour_posts, all_posts,
       hour_posts / mentions - all_posts / n AS lift
FROM rated WHERE above > 0 QUALIFY rank <= 10"""

SCORING_WORKLIST_SQL = _with(POSTS, CATALOG, MATCHES, SCORES) + """,
landings AS (SELECT id AS post_id, fetched_at, left(coalesce(title, '') || ' ' || coalesce(selftext, ''), 512) AS t FROM raw_posts),
past AS (
  SELECT s.post_id, coalesce(arg_max(l.t, l.fetched_at) FILTER (l.fetched_at <= s.scored_at), arg_min(l.t, l.fetched_at)) AS t
  FROM scores s JOIN landings l USING (post_id) GROUP BY s.post_id),
present AS (SELECT post_id, left(coalesce(title, '') || ' ' || coalesce(body, ''), 512) AS t FROM posts WHERE post_id IN (SELECT post_id FROM members)),
rated AS (
  SELECT p.post_id, CASE WHEN s.post_id IS NULL THEN 'new' WHEN s.sentiment_score IS NULL THEN 'failed' WHEN p.t <> past.t THEN 'edited' END AS reason,
         s.scored_at AS last_scored_at, p.t AS text_512
  FROM present p LEFT JOIN scores s USING (post_id) LEFT JOIN past USING (post_id))
SELECT * FROM rated WHERE reason IS NOT NULL"""

PERSONA_REPLY_LATENCY_SQL = f"""
WITH tried AS (
  SELECT *, NOT lag(ok) OVER (PARTITION BY post_id, persona_key ORDER BY replied_at) AS retry
  FROM (SELECT DISTINCT post_id, persona_key, replied_at, {_REPLY_OK} AS ok FROM persona_replies)),
counts AS (SELECT persona_key, count_if(retry) AS retries, count_if(retry AND ok) AS successful FROM tried GROUP BY persona_key),
landed AS (SELECT id AS post_id, min(fetched_at) AS landed_at FROM raw_posts GROUP BY id),
answered AS (
  SELECT persona_key, post_id, (epoch_us(min(replied_at)) - epoch_us(any_value(landed_at))) / 1000000 AS s
  FROM tried JOIN landed USING (post_id) WHERE ok GROUP BY persona_key, post_id),
spread AS (SELECT persona_key, count(*) AS n, quantile_disc(s, 0.5) AS median, quantile_disc(s, 0.95) AS p95, max(s) AS most FROM answered GROUP BY persona_key)
SELECT persona_key, coalesce(n, 0) AS answered_posts, median AS median_seconds, p95 AS p95_seconds, most AS max_seconds, coalesce(retries, 0) AS retries,
       coalesce(successful, 0) AS successful_retries, CASE WHEN retries > 0 THEN successful / retries END AS retry_success_rate
FROM personas LEFT JOIN counts USING (persona_key) LEFT JOIN spread USING (persona_key)"""

HISTORY_RECONCILIATION_SQL = _with(*_COMB, SNAP_PARSED.replace("\nparsed AS", "\nsnap AS").replace("FROM parsed", "FROM snap")) + """,
a AS (SELECT asset, hour, close AS c, coalesce(average_sentiment, 0) AS s, coalesce(mentions, 0) AS m FROM hist),
b AS (SELECT asset, hour, close AS c, average_sentiment AS s, mentions AS m FROM combined),
j AS (
  SELECT asset, hour,
         CASE WHEN a.m IS NULL THEN 'missing' WHEN b.m IS NULL THEN 'extra'
              WHEN a.m <> b.m OR (a.c IS NULL) <> (b.c IS NULL) OR coalesce(abs(a.c - b.c) > 0.0001 * greatest(abs(a.c), abs(b.c)), false)
                   OR abs(a.s - b.s) > 0.0001 * greatest(abs(a.s), abs(b.s)) THEN 'changed' END AS status,
         a.c AS stored_close, b.c AS rebuilt_close, a.s AS stored_sentiment, b.s AS rebuilt_sentiment, a.m AS stored_mentions, b.m AS rebuilt_mentions
  FROM a FULL JOIN b USING (asset, hour))
SELECT * FROM j WHERE status IS NOT NULL"""

# Pairs without a valid reply get the stand-in's answer: the keyword balance plus 1 at odd places of the panel, less 1 at even ones.
PERSONA_SCORING_RUN_SQL = _with(POSTS, CATALOG, MATCHES, SCORES, SCORED, REPLIES) + """,
c AS (
  SELECT asset, post_id, hour, len(list_filter(toks, lambda x: x IN ('and', 'with', 'for'))) - len(list_filter(toks, lambda x: x IN ('of', 'on', 'by'))) AS d
  FROM (SELECT *, regexp_split_to_array(lower(left(text, 2000)), '[^a-z]+') AS toks FROM scored)),
p AS (
  SELECT c.asset, c.hour, """ + ", ".join(
    f"coalesce(w.{k}_score, sign(c.d + {1 - 2 * (i % 2)})) AS {k}, CAST(w.{k}_score IS NULL AS INTEGER) AS {k}_new" for i, k in enumerate(PERSONA_KEYS)) + """
  FROM c LEFT JOIN wide w USING (post_id))
SELECT asset, hour, """ + ", ".join(f"avg({k}) AS {k}_avg_score" for k in PERSONA_KEYS) + """,
       avg(greatest(""" + ", ".join(PERSONA_KEYS) + ") - least(" + ", ".join(PERSONA_KEYS) + """)) AS persona_divergence_avg, count(*) AS mentions,
       CAST(sum(""" + " + ".join(f"{k}_new" for k in PERSONA_KEYS) + """) AS BIGINT) AS new_calls
FROM p GROUP BY asset, hour"""

DELETED_POST_PURGE_SQL = """
WITH l AS (
  SELECT id AS post_id, selftext, fetched_at, coalesce(selftext IN ('[deleted]', '[removed]'), false) AS gone FROM raw_posts),
s AS (
  SELECT post_id, arg_max(selftext, fetched_at) AS marker, arg_max(gone, fetched_at) AS gone, max(fetched_at) FILTER (NOT gone) AS text_at, count(*) AS n
  FROM l GROUP BY post_id)
SELECT post_id, marker, (SELECT min(fetched_at) FROM l WHERE l.post_id = s.post_id AND (text_at IS NULL OR fetched_at > text_at)) AS deleted_since,
       n AS post_rows, (SELECT count(*) FROM classifier_outputs c WHERE c.post_id = s.post_id) AS score_rows,
       (SELECT count(*) FROM persona_replies r WHERE r.post_id = s.post_id) AS reply_rows
FROM s WHERE gone"""

REFERENCE_SQL = {
    "persona_scoring_run": PERSONA_SCORING_RUN_SQL,
    "deleted_post_purge": DELETED_POST_PURGE_SQL,
    "self_scoring_run": SELF_SCORING_RUN_SQL,
    "stored_history_backtest": STORED_HISTORY_BACKTEST_SQL,
    "as_known_backtest": AS_KNOWN_BACKTEST_SQL,
    "trading_rule_backtest": TRADING_RULE_BACKTEST_SQL,
    "burst_words": BURST_WORDS_SQL,
    "scoring_worklist": SCORING_WORKLIST_SQL,
    "persona_reply_latency": PERSONA_REPLY_LATENCY_SQL,
    "history_reconciliation": HISTORY_RECONCILIATION_SQL,
    "hourly_sentiment": HOURLY_SENTIMENT_SQL,
    "scored_posts": SCORED_POSTS_SQL,
    "union_dedup_posts": UNION_DEDUP_POSTS_SQL,
    "cross_asset_posts": CROSS_ASSET_POSTS_SQL,
    "decode_klines": DECODE_KLINES_SQL,
    "candle_ingest": CANDLE_INGEST_SQL,
    "payload_validation": PAYLOAD_VALIDATION_SQL,
    "merge_market_sentiment": MERGE_MARKET_SENTIMENT_SQL,
    "hourly_sentiment_run": HOURLY_SENTIMENT_RUN_SQL,
    "classifier_output_ingest": CLASSIFIER_OUTPUT_INGEST_SQL,
    "forward_return": FORWARD_RETURN_SQL,
    "price_divergence": PRICE_DIVERGENCE_SQL,
    "volume_bursts": VOLUME_BURSTS_SQL,
    "coordinated_timing": COORDINATED_TIMING_SQL,
    "min_mentions_sweep": MIN_MENTIONS_SWEEP_SQL,
    "compact_history": COMPACT_HISTORY_SQL,
    "asset_catalog": ASSET_CATALOG_SQL,
    "normalize_posts": NORMALIZE_POSTS_SQL,
    "post_ingest": POST_INGEST_SQL,
    "label_score": LABEL_SCORE_SQL,
    "classifier_label_audit": CLASSIFIER_LABEL_AUDIT_SQL,
    "compose_text": COMPOSE_TEXT_SQL,
    "hour_bucket": HOUR_BUCKET_SQL,
    "search_posts": SEARCH_POSTS_SQL,
    "term_mention_counts": TERM_MENTION_COUNTS_SQL,
    "latest_candles": LATEST_CANDLES_SQL,
    "candle_revisions": CANDLE_REVISIONS_SQL,
    "candle_gap_report": CANDLE_GAP_REPORT_SQL,
    "read_snapshots": READ_SNAPSHOTS_SQL,
    "snapshot_revisions": SNAPSHOT_REVISIONS_SQL,
    "history_coverage": HISTORY_COVERAGE_SQL,
    "history_backtest": HISTORY_BACKTEST_SQL,
    "history_signal_report": HISTORY_SIGNAL_REPORT_SQL,
    "persona_reply_ingest": PERSONA_REPLY_INGEST_SQL,
    "persona_divergence": PERSONA_DIVERGENCE_SQL,
    "persona_agreement": PERSONA_AGREEMENT_SQL,
    "reply_failure_report": REPLY_FAILURE_REPORT_SQL,
    "hourly_personas": HOURLY_PERSONAS_SQL,
    "merge_returns_personas": MERGE_RETURNS_PERSONAS_SQL,
    "predictiveness": PREDICTIVENESS_SQL,
    "rank_sources": RANK_SOURCES_SQL,
    "persona_backtest_run": RANK_SOURCES_SQL,
    "multi_horizon_predictiveness": MULTI_HORIZON_PREDICTIVENESS_SQL,
    "walk_forward_predictiveness": WALK_FORWARD_PREDICTIVENESS_SQL,
    "flagged_hours": FLAGGED_HOURS_SQL,
    "signal_counts": SIGNAL_COUNTS_SQL,
    "signal_threshold_sweep": SIGNAL_THRESHOLD_SWEEP_SQL,
    "sentiment_rollup": SENTIMENT_ROLLUP_SQL,
    "late_post_restatement": LATE_POST_RESTATEMENT_SQL,
    "landing_latency": LANDING_LATENCY_SQL,
    "top_discussed_posts": TOP_DISCUSSED_POSTS_SQL,
    "live_signal_report": LIVE_SIGNAL_REPORT_SQL,
    "persona_baseline_correlation": PERSONA_BASELINE_CORRELATION_SQL,
    "forum_predictiveness": FORUM_PREDICTIVENESS_SQL,
    "signal_forward_returns": SIGNAL_FORWARD_RETURNS_SQL,
    "persona_panel_drift": PERSONA_PANEL_DRIFT_SQL,
    "sentiment_pipeline": HOURLY_SENTIMENT_RUN_SQL,
    "signal_report": SIGNAL_REPORT_SQL,
    "burst_cluster_overlap": BURST_CLUSTER_OVERLAP_SQL,
    "hourly_sentiment_stream": HOURLY_SENTIMENT_SQL,
    "hourly_personas_stream": HOURLY_PERSONAS_SQL,
    "coordinated_timing_stream": COORDINATED_TIMING_SQL,
    "mention_burst_stream": VOLUME_BURSTS_SQL,
    "candle_stream_ingest": CANDLE_INGEST_SQL,
    "post_stream_ingest": POST_STREAM_INGEST_SQL,
    "hourly_history_upsert": HOURLY_HISTORY_UPSERT_SQL,
    "payload_quarantine": PAYLOAD_QUARANTINE_SQL,
    "classifier_failure_report": CLASSIFIER_FAILURE_REPORT_SQL,
    "score_sentiment": SCORE_SENTIMENT_SQL,
    "score_personas": SCORE_PERSONAS_SQL,
}


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return dict(REFERENCE_SQL)
