"""Expected output rows for the jobs that process raw text."""

from decimal import ROUND_HALF_UP, Decimal

from tests.brute_force import text
from tests.brute_force.ranking import Document


def percent_less(summary):
    percent = Decimal(100 * (summary.doc_word_count - summary.summ_word_count)) / (
        summary.doc_word_count or 1
    )
    return str(percent.quantize(Decimal("0.1"), ROUND_HALF_UP))


def is_publishable(summary):
    return (summary.reduction or 0) > 0.5


def format_reply(url, summary):
    percent = percent_less(summary)
    quotes = "\n\n".join(f">{sentence}" for sentence in summary.summary)
    phrase_line = " | ".join(f"**{phrase}**" for phrase in summary.phrases[:5])
    counts = f"{summary.summ_word_count} of its {summary.doc_word_count} words"
    header = f"The gist of this [article]({url}), in {counts} (**{percent}%** shorter):"
    return (
        percent,
        quotes,
        phrase_line,
        f"{header}\n\n{quotes}\n\nKey phrases: {phrase_line}",
    )


def _fetches_with_article(data):
    return [
        fetch for fetch in data.table("article_fetches") if fetch.article is not None
    ]


def tokenize_articles(data):
    for file in data.table("article_files"):
        yield from (
            (file.file_name, *token) for token in enumerate(text.tokenize(file.body))
        )


def split_sentences(data):
    for file in data.table("article_files"):
        start = 0
        for sent_idx, words in enumerate(text.split(file.body)):
            yield file.file_name, sent_idx, start, len(words), " ".join(words)
            start += len(words)


def tag_and_lemmatize(data):
    for file in data.table("article_files"):
        yield from (
            (file.file_name, *token[:5])
            for token in Document(text.annotate(file.body, data.lexicon)).tokens
        )


def summarize_article_folder(data):
    for file in data.table("article_files"):
        doc = Document(text.annotate(file.body, data.lexicon))
        summary = doc.summary
        header = f"{summary.summ_word_count} of {summary.doc_word_count} words ({percent_less(summary)}% less)"
        phrase_lines = dict.fromkeys(
            f"({phrase.score + 1e-10:.6f},{phrase.phrase})" for phrase in doc.phrases()
        )
        yield file.file_name, header + "\n\n" + "\n".join(summary.summary), "\n".join(
            phrase_lines
        )


def summarize_documents(data):
    for row in data.table("documents"):
        yield row.doc_id, row.lang, *Document(
            text.annotate(row.text, data.lexicon, row.lang)
        ).summary


def extract_articles(data):
    return [
        (page.page_id, *text.extract_article(page.html))
        for page in data.table("stored_pages")
    ]


def fetch_log_from_pages(data):
    for page in data.table("stored_pages"):
        yield page.page_id, page.url, page.fetched_at, None, text.extract_article(
            page.html
        )[1] or None


def summarize_stored_pages(data):
    for page_id, _, article in extract_articles(data):
        word_count = text.word_count(article) if article else None
        if article and word_count > 300:
            yield page_id, "summarized", word_count, *data.article(article).summary
        else:
            yield page_id, "too_short" if article else "no_text", word_count, *[
                None
            ] * 5


def route_by_length(data):
    for fetch in _fetches_with_article(data):
        word_count = text.word_count(fetch.article)
        yield fetch.fetch_id, word_count, (
            "summarize" if word_count > 300 else "skip"
        ), text.repair_quote_spacing(fetch.article)


def annotate_articles(data):
    for fetch in _fetches_with_article(data):
        doc = data.article(fetch.article)
        yield fetch.fetch_id, len(doc.tokens), doc.stored


def format_replies(data):
    return [
        (url, *format_reply(url, data.summary(url)))
        for url in data.cached
        if is_publishable(data.summary(url))
    ]


def summary_cache_merge(data):
    return [
        (url, fetch.fetch_id, *data.summary(url)) for url, fetch in data.cached.items()
    ]


def summary_refresh_upsert(data):
    for url in data.cached:
        latest_fetch = data.usable(url)[-1]
        yield url, latest_fetch.fetch_id, latest_fetch.fetched_at, *data.article(
            latest_fetch.article
        ).summary


def stale_summaries(data):
    for url, cached_fetch in data.cached.items():
        latest_fetch = data.usable(url)[-1]
        if latest_fetch.article != cached_fetch.article:
            old = data.summary(url)
            new = data.article(latest_fetch.article).summary
            reduction_delta = (
                None
                if None in (old.reduction, new.reduction)
                else new.reduction - old.reduction
            )
            n_shared_phrases = len(set(old.phrases[:5]) & set(new.phrases[:5]))
            publishable_changed = is_publishable(old) != is_publishable(new)
            yield url, cached_fetch.fetch_id, latest_fetch.fetch_id, old.summary != new.summary, n_shared_phrases, reduction_delta, publishable_changed


def gate_threshold_sweep(data):
    for min_words in (100, 200, 300, 500):
        first_fetches = [
            usable[0]
            for url in data.fetches_by_url
            if (usable := data.usable(url, min_words))
        ]
        word_counts = [
            data.article(fetch.article).summary[:2] for fetch in first_fetches
        ]
        for percent in (30, 50, 70, 90):
            yield min_words, percent, len(word_counts), sum(
                100 * (doc_words - summary_words) > percent * doc_words
                for doc_words, summary_words in word_counts
            )
