"""Brute-force reference implementations that compute the final output of the streaming jobs."""

import json
from datetime import timedelta
from types import SimpleNamespace

from tests.brute_force import forum, text
from tests.brute_force.corpus import dated_tags
from tests.brute_force.data import ReferenceDataset, group_by
from tests.brute_force.texts import fetch_log_from_pages, format_reply


def _drop_late_polls(polls):
    max_seq_by_feed = {}
    for poll in polls:
        if poll.posts is not None and (
            poll.feed_id not in max_seq_by_feed
            or poll.poll_seq > max_seq_by_feed[poll.feed_id]
        ):
            max_seq_by_feed[poll.feed_id] = poll.poll_seq
            yield poll


def _override_tables(data, **tables):
    patched = ReferenceDataset(data.folder)
    patched.table, patched.article = (
        lambda name: tables[name] if name in tables else data.table(name),
        data.article,
    )
    return patched


def new_posts_stream(data):
    polls = sorted(
        data.table("feed_polls"), key=lambda poll: (poll.landed_at, poll.poll_seq)
    )
    return [entry for entry, _, _ in forum.find_new_entries(_drop_late_polls(polls))]


def summarize_feed_stream(data):
    for entry, _, url, outcome in forum.classify_entries(data):
        if outcome in forum.SUMMARIZED_OUTCOMES:
            doc_length, summary_length, _, sentences, phrases = data.summary(url)
            yield *entry, outcome, doc_length, summary_length, sentences, phrases[:5]
        else:
            yield *entry, outcome, None, None, None, None


def watch_communities_stream(data):
    def filter_recent_news(poll):
        ages = [
            (poll.polled_at - post["created_at"], pos)
            for pos, post in enumerate(poll.posts)
            if post and post["post_id"] is not None and post["created_at"]
            if post["subreddit"] in ("news", "worldnews")
        ]
        recent_positions = [
            pos for age, pos in sorted(ages) if timedelta(0) <= age < timedelta(hours=1)
        ][:10]
        posts = [
            post if pos in recent_positions else None
            for pos, post in enumerate(poll.posts)
        ]
        return SimpleNamespace(**vars(poll) | {"posts": posts})

    polls = [
        filter_recent_news(poll)
        for poll in data.table("feed_polls")
        if poll.posts is not None
    ]
    return summarize_feed_stream(_override_tables(data, feed_polls=polls))


def summarize_raw_feed_stream(data):
    def build_poll(payload):
        posts = payload.get("posts")
        normalized_posts = posts and [
            post and dict.fromkeys(forum.POST_FIELD_TYPES) | post for post in posts
        ]
        return SimpleNamespace(
            feed_id=payload["feed_id"],
            poll_seq=payload["poll_seq"],
            posts=normalized_posts,
        )

    payloads = {row.payload_id: row.payload for row in data.table("poll_payloads")}
    polls = [
        build_poll(json.loads(payloads[row[0]]))
        for row in forum.ingest_poll_payloads(data)
        if row[1] == "accepted"
    ]
    fetches = [
        SimpleNamespace(fetch_id=page_id, url=url, fetched_at=0, article=article)
        for page_id, url, _, _, article in fetch_log_from_pages(data)
    ]
    data = _override_tables(
        data, feed_polls=list(_drop_late_polls(polls)), article_fetches=fetches
    )
    for entry, _, url, outcome in forum.classify_entries(data):
        page_id = (
            data.cached[url].fetch_id if outcome in forum.SUMMARIZED_OUTCOMES else None
        )
        yield *entry, outcome, page_id, *(
            format_reply(url, data.summary(url)) if outcome == "replied" else [None] * 4
        )


def compact_feed_tables(data):
    entries = [
        row
        for row in summarize_feed_stream(data)
        if row[5] not in ("self_post", "blocked")
    ]
    for (feed_id, outcome), rows in group_by(
        entries, lambda row: (row[0], row[5])
    ).items():
        n_tokens = (
            sum(row[7] for row in rows)
            if outcome in forum.SUMMARIZED_OUTCOMES
            else None
        )
        yield feed_id, outcome, len(rows), len({row[4] for row in rows} - {None}), max(
            row[1] for row in rows
        ), n_tokens


def reply_outbox_restart(data):
    outcomes = forum.classify_entries(data)
    return [
        (*entry, *format_reply(url, data.summary(url)))
        for entry, _, url, outcome in outcomes
        if outcome == "replied"
    ]


def summarize_fetch_stream(data):
    fetch_cache = {}
    for fetch in sorted(
        data.table("article_fetches"), key=lambda fetch: fetch.fetch_id
    ):
        if fetch.article is None or text.word_count(fetch.article) <= 300:
            yield fetch.fetch_id, (
                "no_text" if fetch.article is None else "too_short"
            ), None, None, None
        else:
            cached_fetch = fetch_cache.setdefault(fetch.url, fetch)
            summary = data.article(cached_fetch.article).summary
            status = "miss" if cached_fetch is fetch else "hit"
            yield fetch.fetch_id, status, cached_fetch.fetch_id, summary.reduction, summary.summary


def phrase_counts_stream(data):
    for key, pairs in group_by(
        dated_tags(data), lambda pair: (pair[0].published_at.date(), pair[1])
    ).items():
        yield *key, len(pairs), len({row.site for row, _ in pairs} - {None}), min(
            row.published_at for row, _ in pairs
        )


def link_intake_stream(data):
    windowed_posts = [
        (
            (
                post.subreddit,
                forum.floor_to_quarter_hour(post.created_at)
                - timedelta(minutes=15 * n),
            ),
            post,
        )
        for post in data.table("submissions")
        if post.subreddit is not None
        and post.created_at
        and post.landed_at - post.created_at <= timedelta(hours=1)
        for n in range(4)
    ]
    for key, pairs in group_by(windowed_posts, lambda pair: pair[0]).items():
        urls = [
            post.url for _, post in pairs if post.url is not None and not post.is_self
        ]
        yield *key, len(pairs), len(urls), len(set(urls))


def post_fetch_match_stream(data):
    for post in data.table("submissions"):
        if post.url is not None and post.created_at and not post.is_self:
            fetches = [
                fetch
                for fetch in data.fetches_by_url.get(post.url, [])
                if fetch.article is not None
            ]
            delays = (
                (fetch.fetch_id, (fetch.fetched_at - post.created_at).total_seconds())
                for fetch in fetches
            )
            yield post.post_id, *next(
                (match for match in delays if 0 <= match[1] <= 600), (None, None)
            )
