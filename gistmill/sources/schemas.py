"""The declared schemas of the input tables. Nothing is inferred, so reading costs no extra job."""

SENTENCES_TYPE = (
    "array<struct<words: array<string>, tags: array<string>, lemmas: array<string>>>"
)
POSTS_TYPE = (
    "array<struct<post_id: string, subreddit: string, title: string, url: string,"
    " is_self: boolean, created_at: timestamp>>"
)

TABLE_SCHEMAS = {
    "annotated_docs": (
        "doc_id bigint, site string, story_id bigint, title string, published_at timestamp,"
        f" landed_at timestamp, sentences {SENTENCES_TYPE}"
    ),
    "article_fetches": "fetch_id bigint, url string, fetched_at timestamp, http_status int, article string",
    "article_files": "file_name string, body string",
    "doc_texts": "doc_id bigint, text string",
    "documents": "doc_id bigint, text string, lang string",
    "editor_marks": "mark_id bigint, doc_id bigint, sent_idxs array<int>, phrases array<string>",
    "feed_polls": f"feed_id bigint, poll_seq bigint, polled_at timestamp, landed_at timestamp, posts {POSTS_TYPE}",
    "feeds": "feed_id bigint, subreddits array<string>, poll_size int, blocked array<string>",
    "lexicon": "lang string, term string, tag string, lemma string",
    "poll_payloads": "payload_id bigint, landed_at timestamp, payload string",
    "stored_pages": "page_id bigint, url string, fetched_at timestamp, html string",
    "submissions": (
        "post_id string, subreddit string, title string, url string, is_self boolean,"
        " created_at timestamp, landed_at timestamp"
    ),
}

SUMMARY_SCHEMA = "doc_word_count bigint, summ_word_count bigint, reduction double, summary array<string>, phrases array<string>"
