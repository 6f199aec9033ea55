"""In-memory access to a directory of Parquet input tables."""

from collections import defaultdict
from datetime import timedelta
from functools import cache, cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute_force import text
from tests.brute_force.ranking import Document

PRIMARY_KEYS = {
    "article_fetches": ("fetch_id",),
    "submissions": ("post_id",),
    "feed_polls": ("feed_id", "poll_seq"),
}


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def week_start(timestamp):
    return timestamp.date() - timedelta(days=timestamp.weekday())


def fetch_order(fetch):
    return fetch.fetched_at, fetch.fetch_id


class ReferenceDataset:
    def __init__(self, folder):
        self.folder = str(folder)
        self.table = cache(self._table)
        self.article = cache(self._article)

    def _table(self, name):
        """Read a table's rows, deduplicating by primary key if one is defined."""
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        if name in PRIMARY_KEYS:
            rows = {
                tuple(row[column] for column in PRIMARY_KEYS[name]): row for row in rows
            }.values()
        return [SimpleNamespace(**row) for row in rows]

    def _article(self, article):
        return Document(text.annotate(text.repair_quote_spacing(article), self.lexicon))

    @cached_property
    def lexicon(self):
        return {
            (row.lang, row.term): (row.tag, row.lemma) for row in self.table("lexicon")
        }

    @cached_property
    def docs(self):
        return {
            row.doc_id: Document(row.sentences) for row in self.table("annotated_docs")
        }

    @cached_property
    def fetches_by_url(self):
        return group_by(
            sorted(self.table("article_fetches"), key=fetch_order),
            lambda fetch: fetch.url,
        )

    def usable(self, url, min_words=300):
        fetches = self.fetches_by_url.get(url, [])
        return [
            fetch
            for fetch in fetches
            if fetch.article is not None and text.word_count(fetch.article) > min_words
        ]

    @cached_property
    def cached(self):
        """Map each URL to its earliest usable fetch."""
        return {
            url: usable[0]
            for url in self.fetches_by_url
            if (usable := self.usable(url))
        }

    def summary(self, url):
        return self.article(self.cached[url].article).summary
