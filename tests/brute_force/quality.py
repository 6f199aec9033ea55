"""Quality metrics for the approximate and ML jobs, each compared with a baseline."""

import math
from collections import Counter, defaultdict
from statistics import mean

from tests.brute_force import corpus, ranking
from tests.brute_force.data import group_by


def is_held_out(number):
    return number % 5 == 0


def tokens(data, held_out):
    docs = (
        (doc_id, doc)
        for doc_id, doc in data.docs.items()
        if is_held_out(doc_id) == held_out
    )
    return {
        (doc_id, token.word_idx): token for doc_id, doc in docs for token in doc.tokens
    }


def mode_by_key(pairs):
    """Return the most frequent value per key in (key, value) pairs, breaking ties by lowest value."""
    modes = {}
    for (key, value), _ in sorted(
        Counter(pairs).items(), key=lambda item: (-item[1], item[0])
    ):
        modes.setdefault(key, value)
    return modes


def tagger_errors(data, rows):
    """Return error counts for the model and a baseline that gives each word its most frequent tag."""
    expected = tokens(data, held_out=True)
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, token.word, token.tag) for key, token in expected.items()
    )
    lookup = mode_by_key(
        (token.word, token.tag) for token in tokens(data, held_out=False).values()
    )
    return sum(row[3] != row[4] for row in rows), sum(
        row[3] != lookup.get(row[2], "NN") for row in rows
    )


def lemmatizer_errors(data, rows):
    """Return error counts for the model and a lookup-table baseline, on unseen forms and on all forms."""
    lookup = mode_by_key(
        ((token.word, token.tag), token.lemma)
        for token in tokens(data, held_out=False).values()
    )
    expected = [
        (*key, *token[2:5], token[2:4] in lookup)
        for key, token in tokens(data, held_out=True).items()
    ]
    assert sorted(row[:6] for row in rows) == sorted(expected)

    def count_errors(subset):
        return sum(row[4] != row[6] for row in subset), sum(
            row[4] != lookup.get(row[2:4], row[2].lower()) for row in subset
        )

    return count_errors([row for row in rows if not row[5]]), count_errors(rows)


def splitter_errors(data, rows):
    """Return error counts for the model and a baseline that splits at every terminal punctuation mark."""
    expected = [
        (
            doc_id,
            word_idx,
            token.word,
            token is data.docs[doc_id].sentences[token.sent_idx][-1],
        )
        for (doc_id, word_idx), token in tokens(data, held_out=True).items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert all(row[4] for row in rows if row[1] + 1 == len(data.docs[row[0]].tokens))
    return sum(row[3] != row[4] for row in rows), sum(
        row[3] != (row[2] in (".", "!", "?")) for row in rows
    )


def _validate_predictions(data, rows, get_candidates, get_marked_items, top_k):
    """Validate (doc_id, item, label, probability, chosen) rows and return the gold items per held-out document."""
    marks = group_by(data.table("editor_marks"), lambda mark: mark.doc_id)
    rows_by_doc = group_by(rows, lambda row: row[0])
    gold_by_doc = {}
    assert all(map(is_held_out, rows_by_doc))
    for doc_id in filter(is_held_out, data.docs):
        candidates = set(get_candidates(data.docs[doc_id]))
        gold = candidates & {
            item for mark in marks.get(doc_id, []) for item in get_marked_items(mark)
        }
        predictions = sorted(
            rows_by_doc.get(doc_id, []), key=lambda row: (-row[3], row[1])
        )
        assert sorted(row[1:3] for row in predictions) == [
            (item, item in gold if gold else None) for item in sorted(candidates)
        ]
        assert all(
            0 <= row[3] <= 1 and row[4] == (rank < top_k)
            for rank, row in enumerate(predictions)
        )
        gold_by_doc[doc_id] = gold
    return gold_by_doc


def selector_hits(data, rows):
    """Count editor-selected sentences in the model's top 3, the PageRank top 3 and the lead-3 baseline."""
    gold_by_doc = _validate_predictions(
        data, rows, lambda doc: doc.sentences, lambda mark: mark.sent_idxs or [], 3
    )
    ranked_hits = sum(
        len(gold & set(data.docs[doc_id].ranking[:3]))
        for doc_id, gold in gold_by_doc.items()
    )
    lead_hits = sum(
        len(gold & set(list(data.docs[doc_id].sentences)[:3]))
        for doc_id, gold in gold_by_doc.items()
    )
    return sum(bool(row[2] and row[4]) for row in rows), ranked_hits, lead_hits


def noun_phrases(doc):
    return [
        " ".join(word.term for word in run)
        for run in ranking.find_consecutive_runs(doc.nouns)
    ]


def phrase_ranker_hits(data, rows):
    """Count editor-selected phrases in the model's top 5 and in the summary's top 5."""
    gold_by_doc = _validate_predictions(
        data, rows, noun_phrases, lambda mark: corpus.normalize_phrases(mark.phrases), 5
    )
    return sum(bool(row[2] and row[4]) for row in rows), sum(
        len(gold & data.docs[doc_id].tags) for doc_id, gold in gold_by_doc.items()
    )


def link_errors(data, rows):
    """Return the mean squared error of the model and of always predicting the training base rate."""
    labels = {url: bool(data.usable(url)) for url in data.fetches_by_url}
    held_out = {
        url
        for url, fetches in data.fetches_by_url.items()
        if is_held_out(min(f.fetch_id for f in fetches))
    }
    assert sorted(row[:2] for row in rows) == sorted(
        (url, labels[url]) for url in held_out
    )
    base_rate = mean(usable for url, usable in labels.items() if url not in held_out)
    return mean((row[2] - row[1]) ** 2 for row in rows), mean(
        (base_rate - row[1]) ** 2 for row in rows
    )


def topic_cohesion(data, rows):
    """Return the cohesion of the topics and of a baseline that groups by the last digit of ``doc_id``."""
    scores = {doc_id: doc.term_scores for doc_id, doc in data.docs.items() if doc.nouns}
    assert sorted(row[0] for row in rows) == sorted(scores)

    def sum_unit_vectors(get_group):
        sums = defaultdict(Counter)
        for doc_id, terms in scores.items():
            norm = math.hypot(*terms.values())
            sums[get_group(doc_id)].update(
                {term: score / norm for term, score in terms.items()}
            )
        return sums

    sums = sum_unit_vectors({row[0]: row[1] for row in rows}.get)
    for topic, terms in {(row[1], tuple(row[2])) for row in rows}:
        top_weights = [weight for _, weight in sums[topic].most_common(5)]
        assert 0 <= topic <= 9 and len(terms) == len(top_weights)
        assert all(
            math.isclose(sums[topic][term], weight)
            for term, weight in zip(terms, top_weights)
        )
    groupings = (sums, sum_unit_vectors(lambda doc_id: doc_id % 10))
    return tuple(
        sum(math.hypot(*total.values()) for total in grouping.values())
        for grouping in groupings
    )


def quick_summary_score_ratios(data, rows):
    """Return the ratio of the selected sentences' score to the optimal score: per-document minimum and overall."""
    rows_by_doc = group_by(rows, lambda row: row[0])
    assert set(rows_by_doc) == {
        doc_id for doc_id, doc in data.docs.items() if doc.tokens
    }
    totals = []
    for doc_id, selected in rows_by_doc.items():
        doc = data.docs[doc_id]
        assert len(selected) == len({idx for _, idx, _ in selected}) == len(doc.chosen)
        assert all(display == doc.display(idx) for _, idx, display in selected)
        totals.append(
            (
                sum(doc.scores[idx] for _, idx, _ in selected),
                sum(doc.scores[idx] for idx in doc.chosen),
            )
        )
    return min(actual / best for actual, best in totals), sum(
        actual for actual, _ in totals
    ) / sum(best for _, best in totals)


def count_shared_keywords(keywords):
    """Count the keywords each document shares with every other document, omitting overlaps below two."""
    return {
        doc_id: {
            other_id: len(terms & other_terms)
            for other_id, other_terms in keywords.items()
            if other_id != doc_id and len(terms & other_terms) > 1
        }
        for doc_id, terms in keywords.items()
    }
