"""DuckDB reference queries, used by tests to verify the output of the post, poll and fetch jobs."""

_POSTS_CTE = "posts AS (SELECT DISTINCT *, created_at AT TIME ZONE 'UTC' AS created FROM submissions)"
_FETCHES_CTE = """
    fetches AS (
        SELECT DISTINCT *,
            if(regexp_full_match(article, ' +'), 0, len(string_split(rtrim(article, ' '), ' ')))::INT AS words
        FROM article_fetches)"""
_IS_SUBSCRIBED = "(len(subreddits) = 0 OR list_contains(subreddits, subreddit))"
_IS_ALLOWED_LINK = "is_self IS NOT TRUE AND len(list_filter(blocked, lambda barred: contains(url, barred))) = 0"
_IS_HTTP_URL = "coalesce(regexp_matches(url, '^(?i)https?://'), false)"
_SUCCESSFUL_POLLS = "SELECT DISTINCT * FROM feed_polls WHERE posts IS NOT NULL"
_IN_ORDER_POLLS = f"""
    FROM ({_SUCCESSFUL_POLLS})
    QUALIFY poll_seq = max(poll_seq) OVER (PARTITION BY feed_id ORDER BY landed_at, poll_seq)"""


def _entries(polls: str) -> str:
    """Build CTEs for the numbered ``polls``, their exploded ``entries``, and those new since the previous poll (``fresh``)."""
    return f"""
    polls AS (SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY poll_seq) AS poll_no FROM ({polls})),
    entries AS (
        SELECT *, row_number() OVER (PARTITION BY feed_id, poll_no, post_id ORDER BY pos) AS copy_no FROM (
            SELECT feed_id, poll_seq, poll_no, polled_at, (generate_subscripts(posts, 1) - 1)::INT AS pos,
                unnest(posts, recursive := true)
            FROM polls)
        WHERE post_id IS NOT NULL),
    fresh AS (
        SELECT * FROM entries ANTI JOIN (SELECT * REPLACE (poll_no + 1 AS poll_no) FROM entries)
        USING (feed_id, poll_no, post_id, copy_no))"""


ROUTE_BY_LENGTH = rf"""
    WITH {_FETCHES_CTE}
    SELECT fetch_id, words AS raw_word_count, if(words > 300, 'summarize', 'skip') AS route,
        article.regexp_replace('(\p{{Ll}})\.(\p{{Lu}})', '\1. \2', 'g')
            .regexp_replace('(\p{{Ll}})\."(\p{{Lu}})', '\1. " \2', 'g') AS repaired
    FROM fetches WHERE article IS NOT NULL"""

FILTER_SUBREDDITS = f"""
    WITH {_POSTS_CTE}
    SELECT post_id, subreddit, title, url, is_self, created AS created_at
    FROM posts WHERE subreddit IN ('news', 'worldnews')"""

FILTER_LINK_POSTS = f"""
    WITH {_POSTS_CTE}
    SELECT feed_id, post_id, subreddit, url FROM posts JOIN feeds ON {_IS_SUBSCRIBED} WHERE url IS NOT NULL AND {_IS_ALLOWED_LINK}"""

NEWEST_POSTS = f"""
    WITH {_POSTS_CTE},
    moments AS (
        SELECT *, time_bucket(INTERVAL 15 MINUTE, created) + to_minutes(15 * unnest(range(5))) AS listed_at FROM posts)
    SELECT feed_id, listed_at,
        (row_number() OVER (PARTITION BY feed_id, listed_at ORDER BY created DESC, post_id DESC))::INT AS rank, post_id
    FROM moments JOIN feeds ON {_IS_SUBSCRIBED}
    WHERE created <= listed_at AND created > listed_at - INTERVAL 1 HOUR QUALIFY rank <= poll_size"""

SNAPSHOT_DIFF = f"WITH {_entries(_SUCCESSFUL_POLLS)} SELECT feed_id, poll_seq, pos, post_id, url FROM fresh"

NEW_POSTS_STREAM = f"WITH {_entries(_IN_ORDER_POLLS)} SELECT feed_id, poll_seq, pos, post_id, url FROM fresh"

POST_LISTING_SPELLS = f"""
    WITH {_entries(_SUCCESSFUL_POLLS)},
    spells AS (
        SELECT feed_id, post_id, min(poll_seq) AS first_seq, max(poll_seq) AS last_seq, count(*) AS n_polls FROM (
            SELECT *, poll_no - row_number() OVER (PARTITION BY feed_id, post_id ORDER BY poll_no) AS spell
            FROM entries WHERE copy_no = 1)
        GROUP BY feed_id, post_id, spell)
    SELECT feed_id, post_id, (row_number() OVER (PARTITION BY feed_id, post_id ORDER BY first_seq))::INT AS spell_no,
        first_seq, last_seq, n_polls,
        last_seq = (SELECT max(poll_seq) FROM polls WHERE feed_id = spells.feed_id) AS still_listed
    FROM spells"""

QUARANTINE_POSTS = f"""
    WITH {_POSTS_CTE}, {_FETCHES_CTE}
    SELECT post_id, title, url,
        CASE WHEN NOT {_IS_HTTP_URL} THEN 'bad_url' WHEN n IS NULL THEN 'no_page'
            WHEN words IS NULL THEN 'no_text' WHEN words <= 300 THEN 'too_short' END AS reason,
        if(reason = 'too_short', words, NULL) AS raw_word_count
    FROM (SELECT *, ['reddit', 'twitter', 'imgur'] AS blocked FROM posts)
    LEFT JOIN (SELECT url, count(*) AS n, max(words) AS words FROM fetches GROUP BY url) USING (url)
    WHERE {_IS_ALLOWED_LINK} AND reason IS NOT NULL"""

POLL_COVERAGE = f"""
    WITH {_POSTS_CTE}, {_entries(_SUCCESSFUL_POLLS)},
    due AS (
        SELECT DISTINCT feed_id, post_id FROM polls JOIN feeds USING (feed_id)
        JOIN posts ON polled_at BETWEEN created_at AND created_at + INTERVAL 60 SECOND WHERE {_IS_SUBSCRIBED}),
    missed AS (SELECT * FROM due ANTI JOIN entries USING (feed_id, post_id))
    SELECT *, n_missed / nullif(n_due, 0) AS miss_rate FROM (
        SELECT feed_id,
            (SELECT count(*) FROM polls WHERE feed_id = f.feed_id) AS n_polls,
            (SELECT count(*) FROM polls WHERE feed_id = f.feed_id AND len(polls.posts) >= poll_size) AS n_full,
            (SELECT count(*) FROM due WHERE feed_id = f.feed_id) AS n_due,
            (SELECT count(*) FROM missed WHERE feed_id = f.feed_id) AS n_missed
        FROM feeds f)"""

CACHE_HIT_RATES = f"""
    WITH {_FETCHES_CTE}, {_entries(_SUCCESSFUL_POLLS)},
    requests AS (
        SELECT url, (polled_at AT TIME ZONE 'UTC')::DATE AS poll_day,
            row_number() OVER (PARTITION BY url ORDER BY polled_at) = 1 AS is_miss
        FROM (SELECT * REPLACE (coalesce(blocked, []) AS blocked) FROM fresh LEFT JOIN feeds USING (feed_id))
        WHERE {_IS_ALLOWED_LINK} AND {_IS_HTTP_URL} AND url IN (SELECT url FROM fetches WHERE words > 300))
    SELECT poll_day, count(*) AS n_requests, count(DISTINCT url) AS n_urls, count(*) FILTER (is_miss) AS n_misses,
        n_requests - n_misses AS n_hits, n_hits / n_requests AS hit_rate
    FROM requests GROUP BY poll_day"""

LINK_INTAKE_STREAM = f"""
    WITH {_POSTS_CTE}
    SELECT subreddit, window_start, count(*) AS n_posts, count(link) AS n_links, count(DISTINCT link) AS n_urls FROM (
        SELECT subreddit, if(is_self, NULL, url) AS link,
            time_bucket(INTERVAL 15 MINUTE, created) - to_minutes(15 * unnest(range(4))) AS window_start
        FROM posts WHERE subreddit IS NOT NULL AND landed_at <= created_at + INTERVAL 1 HOUR)
    GROUP BY ALL"""

POST_FETCH_MATCH_STREAM = f"""
    WITH {_POSTS_CTE}, {_FETCHES_CTE}
    SELECT post_id, fetch_id, (epoch_us(fetched_at) - epoch_us(created_at)) / 1e6 AS wait_seconds
    FROM posts LEFT JOIN fetches ON posts.url = fetches.url AND article IS NOT NULL
        AND fetched_at BETWEEN created_at AND created_at + INTERVAL 600 SECOND
    WHERE posts.url IS NOT NULL AND created_at IS NOT NULL AND is_self IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at, fetch_id) = 1"""
