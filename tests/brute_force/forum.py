"""Brute-force reference implementations of the batch jobs on posts and polls."""

import json
import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

from tests.brute_force import text
from tests.brute_force.data import group_by
from tests.brute_force.texts import is_publishable, format_reply

BLOCKED_URL_SUBSTRINGS = ("reddit", "twitter", "imgur")
POST_FIELD_TYPES = {
    "post_id": str,
    "subreddit": str,
    "title": str,
    "url": str,
    "is_self": bool,
    "created_at": int,
}
SUMMARIZED_OUTCOMES = ("low_reduction", "replied")


def is_http_url(url):
    return url is not None and url.lower().startswith(("http://", "https://"))


def is_blocked(url, blocked):
    return url is not None and any(
        substring is not None and substring in url for substring in blocked
    )


def is_watched_by_feed(feed, post):
    return not feed.subreddits or (
        post.subreddit is not None and post.subreddit in feed.subreddits
    )


def outcome(data, post, blocked=BLOCKED_URL_SUBSTRINGS):
    if post.is_self:
        return "self_post"
    if is_blocked(post.url, blocked):
        return "blocked"
    if not is_http_url(post.url):
        return "bad_url"
    if post.url not in data.fetches_by_url:
        return "no_page"
    if all(fetch.article is None for fetch in data.fetches_by_url[post.url]):
        return "no_text"
    if post.url not in data.cached:
        return "too_short"
    return "replied" if is_publishable(data.summary(post.url)) else "low_reduction"


def group_polls_by_feed(polls):
    successful = sorted(
        (poll for poll in polls if poll.posts is not None),
        key=lambda poll: poll.poll_seq,
    )
    return group_by(successful, lambda poll: poll.feed_id)


def listed_ids(poll):
    return [
        post["post_id"] for post in poll.posts if post and post["post_id"] is not None
    ]


def find_new_entries(polls):
    for feed_polls in group_polls_by_feed(polls).values():
        previous_ids = []
        for poll in feed_polls:
            for pos, post in enumerate(poll.posts):
                if post and post["post_id"] in previous_ids:
                    previous_ids.remove(post["post_id"])
                elif post and post["post_id"] is not None:
                    yield (
                        poll.feed_id,
                        poll.poll_seq,
                        pos,
                        post["post_id"],
                        post["url"],
                    ), poll, SimpleNamespace(**post)
            previous_ids = listed_ids(poll)


def classify_entries(data):
    blocklists = {feed.feed_id: feed.blocked for feed in data.table("feeds")}
    for entry, poll, post in find_new_entries(data.table("feed_polls")):
        yield entry, poll, post.url, outcome(
            data, post, blocklists.get(poll.feed_id, ())
        )


def floor_to_quarter_hour(timestamp):
    return timestamp.replace(
        minute=timestamp.minute // 15 * 15, second=0, microsecond=0
    )


def _reject_json_constant(constant):
    raise ValueError(constant)


def _is_valid_poll(poll):
    def matches_schema(post):
        return isinstance(post, dict) and all(
            type(post.get(name)) in (field_type, type(None))
            for name, field_type in POST_FIELD_TYPES.items()
        )

    posts = poll.get("posts")
    has_required_fields = all(
        type(poll.get(name)) is int for name in ("feed_id", "poll_seq", "polled_at")
    )
    return has_required_fields and (
        posts is None
        or (
            isinstance(posts, list)
            and all(post is None or matches_schema(post) for post in posts)
        )
    )


def ingest_poll_payloads(data):
    seen = set()
    for row in sorted(data.table("poll_payloads"), key=lambda row: row.payload_id):
        try:
            poll = json.loads(row.payload or "", parse_constant=_reject_json_constant)
        except ValueError:
            poll = None
        if not isinstance(poll, dict):
            yield row.payload_id, "malformed", *[None] * 4
        elif not _is_valid_poll(poll):
            yield row.payload_id, "invalid", *[None] * 4
        elif (key := (poll["feed_id"], poll["poll_seq"])) in seen:
            yield row.payload_id, "duplicate", *[None] * 4
        else:
            seen.add(key)
            post_ids = (
                None
                if poll.get("posts") is None
                else [(post or {}).get("post_id") for post in poll["posts"]]
            )
            yield row.payload_id, "accepted", *key, datetime.fromtimestamp(
                poll["polled_at"], UTC
            ), post_ids


def _filter_news_posts(data):
    return [
        post
        for post in data.table("submissions")
        if post.subreddit in ("news", "worldnews")
    ]


def filter_subreddits(data):
    return [
        (p.post_id, p.subreddit, p.title, p.url, p.is_self, p.created_at)
        for p in _filter_news_posts(data)
    ]


def filter_link_posts(data):
    for feed in data.table("feeds"):
        for post in data.table("submissions"):
            if (
                is_watched_by_feed(feed, post)
                and not post.is_self
                and post.url is not None
                and not is_blocked(post.url, feed.blocked)
            ):
                yield feed.feed_id, post.post_id, post.subreddit, post.url


def newest_posts(data):
    dated_posts = [
        post for post in data.table("submissions") if post.created_at is not None
    ]
    snapshot_posts = [
        (floor_to_quarter_hour(post.created_at) + timedelta(minutes=15 * n), post)
        for post in dated_posts
        for n in range(6)
    ]
    in_window = [
        (as_of, post)
        for as_of, post in snapshot_posts
        if as_of - timedelta(hours=1) < post.created_at <= as_of
    ]
    for as_of, candidates in group_by(in_window, lambda pair: pair[0]).items():
        newest_first = sorted(
            (post for _, post in candidates),
            key=lambda post: (post.created_at, post.post_id),
            reverse=True,
        )
        for feed in data.table("feeds"):
            for rank, post in enumerate(
                (post for post in newest_first if is_watched_by_feed(feed, post)), 1
            ):
                if rank <= feed.poll_size:
                    yield feed.feed_id, as_of, rank, post.post_id


def snapshot_diff(data):
    return [entry for entry, _, _ in find_new_entries(data.table("feed_polls"))]


def post_listing_spells(data):
    for feed_id, polls in group_polls_by_feed(data.table("feed_polls")).items():
        runs_by_post, previous_ids = {}, set()
        for poll in polls:
            for post_id in set(listed_ids(poll)):
                if post_id not in previous_ids:
                    runs_by_post.setdefault(post_id, []).append([])
                runs_by_post[post_id][-1].append(poll.poll_seq)
            previous_ids = set(listed_ids(poll))
        for post_id, runs in runs_by_post.items():
            for run_number, run in enumerate(runs, 1):
                yield feed_id, post_id, run_number, run[0], run[-1], len(run), run[
                    -1
                ] == polls[-1].poll_seq


def quarantine_posts(data):
    for post in data.table("submissions"):
        reason = outcome(data, post)
        if reason == "too_short":
            articles = [
                fetch.article
                for fetch in data.fetches_by_url[post.url]
                if fetch.article is not None
            ]
            yield post.post_id, post.title, post.url, reason, max(
                map(text.word_count, articles)
            )
        elif reason in ("bad_url", "no_page", "no_text"):
            yield post.post_id, post.title, post.url, reason, None


def summarize_post_archive(data):
    for post in _filter_news_posts(data):
        result = outcome(data, post)
        reduction = (
            data.summary(post.url).reduction if result in SUMMARIZED_OUTCOMES else None
        )
        reply_parts = (
            format_reply(post.url, data.summary(post.url))[1:3]
            if result == "replied"
            else (None, None)
        )
        yield post.post_id, post.created_at and post.created_at.date(), post.url, result, reduction, *reply_parts


def poll_coverage(data):
    polls_by_feed = group_polls_by_feed(data.table("feed_polls"))
    for feed in data.table("feeds"):
        polls = polls_by_feed.get(feed.feed_id, [])
        poll_times = [poll.polled_at.timestamp() for poll in polls]
        created_by_post = {
            p.post_id: p.created_at.timestamp()
            for p in data.table("submissions")
            if p.created_at and is_watched_by_feed(feed, p)
        }
        expected_ids = {
            post_id
            for post_id, created in created_by_post.items()
            if any(created <= ts <= created + 60 for ts in poll_times)
        }
        n_missed = len(expected_ids.difference(*map(listed_ids, polls)))
        n_full_polls = sum(len(poll.posts) >= feed.poll_size for poll in polls)
        yield feed.feed_id, len(polls), n_full_polls, len(expected_ids), n_missed, (
            n_missed / len(expected_ids) if expected_ids else None
        )


def cache_hit_rates(data):
    requests = sorted(
        (poll.polled_at.date(), url)
        for _, poll, url, result in classify_entries(data)
        if result in SUMMARIZED_OUTCOMES
    )
    cached_urls = set()
    for day, daily_requests in group_by(requests, lambda request: request[0]).items():
        urls = {url for _, url in daily_requests}
        hits = len(daily_requests) - len(urls - cached_urls)
        yield day, len(daily_requests), len(urls), len(
            urls - cached_urls
        ), hits, hits / len(daily_requests)
        cached_urls |= urls


def host_yield(data):
    links = [
        post
        for post in data.table("submissions")
        if not post.is_self and is_http_url(post.url)
    ]
    for host, posts in group_by(
        links, lambda post: re.split("[/:?#]", post.url.split("://", 1)[1])[0].lower()
    ).items():
        counts = Counter(outcome(data, post) for post in posts)
        funnel = (
            counts["blocked"],
            counts["no_page"] + counts["no_text"],
            counts["too_short"],
            counts["low_reduction"],
            counts["replied"],
        )
        yield host, len(posts), len({post.url for post in posts}), *funnel, counts[
            "replied"
        ] / len(posts)


def subreddit_top_phrases(data):
    replied_posts = [
        post
        for post in data.table("submissions")
        if post.subreddit is not None and outcome(data, post) == "replied"
    ]
    for subreddit, posts in group_by(
        replied_posts, lambda post: post.subreddit
    ).items():
        tag_urls = [
            (tag, post.url)
            for post in posts
            for tag in {phrase.lower() for phrase in data.summary(post.url).phrases[:5]}
        ]
        counts = sorted(
            (-len(set(pairs)), -len(pairs), tag)
            for tag, pairs in group_by(tag_urls, lambda pair: pair[0]).items()
        )
        for rank, (neg_url_count, neg_post_count, tag) in enumerate(counts[:10], 1):
            yield subreddit, rank, tag, -neg_url_count, -neg_post_count
