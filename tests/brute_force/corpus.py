"""Brute-force reference implementations of the jobs on annotated documents."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from statistics import mean, median

import regex

from tests.brute_force import ranking
from tests.brute_force.data import group_by, week_start
from tests.brute_force.ranking import rank_by_score, pagerank, round_score


def per_document(rows_of):
    return lambda data: [
        (doc_id, *row) for doc_id, doc in data.docs.items() for row in rows_of(doc)
    ]


@per_document
def summarize_annotated(doc):
    yield doc.summary


@per_document
def chronological_summary(doc):
    yield doc.summary[:4]


@per_document
def flatten_tokens(doc):
    return doc.tokens


@per_document
def filter_pos(doc):
    return [noun[:-1] for noun in doc.nouns]


@per_document
def validate_annotations(doc):
    sizes = [
        [len((sentence or {}).get(name) or []) for name in ("words", "tags", "lemmas")]
        for sentence in doc.stored
    ]
    dropped = sum(min(size) == 0 for size in sizes)
    truncated = sum(0 < min(size) < max(size) for size in sizes)
    status = "empty" if not doc.tokens else "damaged" if dropped or truncated else "ok"
    yield len(sizes), dropped, truncated, len(doc.tokens), sum(
        size[0] for size in sizes
    ) - len(doc.tokens), status


@per_document
def assemble_sentences(doc):
    return [
        (idx, doc.size([idx]), len(doc.lemmas[idx]), doc.joined(idx), doc.display(idx))
        for idx in doc.sentences
    ]


@per_document
def token_neighbors(doc):
    words = [token.word for token in doc.tokens]
    for noun in doc.nouns:
        idx = noun.word_idx
        yield idx, noun.term, words[max(idx - 2, 0) : idx], words[idx + 1 : idx + 3]


@per_document
def sentence_edges(doc):
    return [(*pair, *values) for pair, values in doc.similarities.items()]


@per_document
def rank_sentences(doc):
    return [(idx, doc.scores[idx], rank) for rank, idx in enumerate(doc.ranking, 1)]


@per_document
def top_sentences(doc):
    for position, idx in enumerate(doc.chosen, 1):
        yield idx, doc.scores[idx], doc.ranking.index(idx) + 1, position, doc.display(
            idx
        )


@per_document
def rank_sentences_weighted(doc):
    scores = pagerank(
        doc.sentences,
        doc.edges,
        weights={pair: values[1] for pair, values in doc.similarities.items()},
    )
    return [
        (idx, scores[idx], rank, doc.ranking.index(idx) + 1)
        for rank, idx in enumerate(rank_by_score(scores), 1)
    ]


def title_focused_summary(data):
    for row in data.table("annotated_docs"):
        doc = data.docs[row.doc_id]
        title_terms = set(regex.findall(r"\P{White_Space}+", (row.title or "").lower()))
        hits = {
            idx: len(title_terms & {t.term for t in tokens if t.is_noun})
            for idx, tokens in doc.sentences.items()
        }
        scores = pagerank(
            doc.sentences,
            doc.edges,
            start={idx: 0.15 * (1 + hits[idx]) for idx in hits},
        )
        for rank, idx in enumerate(doc.head(rank_by_score(scores)), 1):
            yield row.doc_id, idx, hits[idx], scores[idx], rank


@per_document
def budget_summary(doc):
    selected = []
    for idx in doc.ranking:
        if doc.size([*selected, idx]) <= 100:
            selected.append(idx)
    yield sorted(selected), [doc.display(idx) for idx in sorted(selected)], doc.size(
        selected
    )


def story_digest(data):
    stories = group_by(data.table("annotated_docs"), lambda row: row.story_id)
    stories.pop(None, None)
    for story_id, rows in stories.items():
        first_by_text = {}
        for doc_id in sorted(row.doc_id for row in rows):
            for idx in data.docs[doc_id].chosen:
                first_by_text.setdefault(data.docs[doc_id].display(idx), (doc_id, idx))
        lemmas = {
            (doc_id, idx): data.docs[doc_id].lemmas[idx]
            for doc_id, idx in first_by_text.values()
        }
        scores = pagerank(lemmas, ranking.build_overlap_edges(lemmas))
        for rank, (doc_id, idx) in enumerate(rank_by_score(scores)[:4], 1):
            yield story_id, rank, doc_id, idx, scores[doc_id, idx], data.docs[
                doc_id
            ].display(idx)


@per_document
def sentence_components(doc):
    for members in ranking.components(doc.sentences, doc.edges):
        n_edges = sum(src in members for src, _ in doc.edges) // 2
        yield min(members), len(members), n_edges, doc.size(members), len(
            members & set(doc.chosen)
        )


def summary_length_sweep(data):
    docs = [doc for doc in data.docs.values() if doc.nouns]
    for k in range(1, 7):
        reductions = [1 - doc.size(doc.ranking[:k]) / len(doc.tokens) for doc in docs]
        coverages = [
            len({lemma for idx in doc.ranking[:k] for lemma in doc.lemmas[idx]})
            / len({noun.lemma for noun in doc.nouns})
            for doc in docs
        ]
        means = (mean(reductions), mean(coverages)) if docs else (None, None)
        yield k, len(docs), *means, sum(reduction > 0.5 for reduction in reductions)


def site_summary_profile(data):
    rows = [
        row
        for row in data.table("annotated_docs")
        if row.site is not None and data.docs[row.doc_id].tokens
    ]
    for site, site_rows in group_by(rows, lambda row: row.site).items():
        docs = [data.docs[row.doc_id] for row in site_rows]
        doc_lengths, summary_lengths, reductions, *_ = zip(
            *(doc.summary for doc in docs)
        )
        in_lead = [idx in list(doc.sentences)[:3] for doc in docs for idx in doc.chosen]
        n_publishable = sum(reduction > 0.5 for reduction in reductions)
        yield site, len(docs), n_publishable, sum(doc_lengths), sum(
            summary_lengths
        ), median(reductions), sum(in_lead) / len(in_lead)


@per_document
def distinct_terms(doc):
    counts = Counter(noun.term for noun in doc.nouns)
    return [
        (term, word.lemma, word.word_idx, counts[term])
        for term, word in ranking.first_occurrences(doc.nouns).items()
    ]


@per_document
def keyword_edges(doc):
    return ranking.build_keyword_edges(doc.nouns)


def cooccurrence_edges(data):
    return [edge[:3] for edge in keyword_edges(data) if edge[3] == "near"]


def common_stem_edges(data):
    return [edge[:3] for edge in keyword_edges(data) if edge[3] == "lemma"]


@per_document
def rank_keywords(doc):
    counts = Counter(noun.term for noun in doc.nouns)
    for rank, word in enumerate(doc.ranked_terms(doc.term_scores), 1):
        yield word.term, word.lemma, word.word_idx, counts[word.term], doc.term_scores[
            word.term
        ], rank


def _rank_summary_keywords(doc, legacy):
    nouns, scores = doc.summary_keywords(legacy)
    ranked_nouns = sorted(nouns, key=lambda noun: -round_score(scores[noun.term]))
    return [
        (noun.word_idx, noun.word, scores[noun.term], rank)
        for rank, noun in enumerate(ranked_nouns, 1)
    ]


@per_document
def summary_keywords(doc):
    return _rank_summary_keywords(doc, legacy=False)


@per_document
def rank_keywords_compat(doc):
    return _rank_summary_keywords(doc, legacy=True)


@per_document
def keyword_window_sweep(doc):
    windows = (1, 2, 3, 5) if doc.nouns else ()
    top_terms = {
        size: [
            word.term
            for word in doc.ranked_terms(ranking.term_scores(doc.nouns, size))[:10]
        ]
        for size in windows
    }
    for size, terms in top_terms.items():
        yield size, len(ranking.build_keyword_edges(doc.nouns, size)), terms, len(
            set(terms) & set(top_terms[2])
        )


def _document_frequencies(data):
    return Counter(
        term for doc in data.docs.values() for term in {noun.term for noun in doc.nouns}
    )


def corpus_keyword_rank(data):
    frequencies = _document_frequencies(data)
    edges = [edge[:2] for edge in {edge[1:] for edge in keyword_edges(data)}]
    degrees = Counter(src for src, _ in edges)
    scores = pagerank(frequencies, edges)
    return [
        (term, count, degrees[term], scores[term])
        for term, count in frequencies.items()
    ]


def distinctive_keywords(data):
    frequencies = _document_frequencies(data)
    n_docs = sum(bool(doc.nouns) for doc in data.docs.values())
    for doc_id, doc in data.docs.items():
        weights = {
            term: score * math.log(n_docs / frequencies[term])
            for term, score in doc.term_scores.items()
        }
        for rank, word in enumerate(doc.ranked_terms(weights)[:10], 1):
            yield doc_id, rank, word.term, frequencies[word.term], weights[word.term]


@per_document
def extract_phrases(doc):
    return [(*phrase, rank) for rank, phrase in enumerate(doc.phrases(), 1)]


@per_document
def extract_phrases_compat(doc):
    return [(*phrase, rank) for rank, phrase in enumerate(doc.phrases(legacy=True), 1)]


@per_document
def distinct_phrases(doc):
    return [
        (rank, phrase.phrase, phrase.score, phrase.start_idx)
        for rank, phrase in enumerate(doc.distinct_phrases(), 1)
    ]


def top_phrases(data):
    return [row for row in distinct_phrases(data) if row[1] <= 5]


@per_document
def consecutive_runs(doc):
    return ranking.phrases(doc.nouns, doc.term_scores)


@per_document
def noun_adjective_runs(doc):
    words = [token for token in doc.tokens if token.tag.startswith(("NN", "JJ"))]
    return ranking.phrases(words, ranking.term_scores(words))


def phrase_index(data):
    postings = defaultdict(dict)
    for doc_id, _, _, phrase, score, _ in extract_phrases(data):
        postings[phrase.lower()][doc_id] = max(
            score, postings[phrase.lower()].get(doc_id, 0)
        )
    return [
        (phrase, len(scores), sum(scores.values()), rank_by_score(scores)[:10])
        for phrase, scores in postings.items()
    ]


def dated_tags(data):
    rows = [row for row in data.table("annotated_docs") if row.published_at is not None]
    return [(row, tag) for row in rows for tag in data.docs[row.doc_id].tags]


def trending_phrases(data):
    counts = Counter(
        (week_start(row.published_at), tag) for row, tag in dated_tags(data)
    )
    for week, keys in group_by(counts, lambda key: key[0]).items():
        changes = [
            (tag, counts[week, tag], counts[week - timedelta(days=7), tag])
            for _, tag in keys
        ]
        rising = sorted(
            (previous - current, -current, tag, previous)
            for tag, current, previous in changes
            if current > previous
        )
        for rank, (neg_growth, neg_count, tag, previous) in enumerate(rising[:20], 1):
            yield week, rank, tag, -neg_count, previous, -neg_growth


def phrase_clusters(data):
    edges = [
        (src, dst)
        for src, dst in combinations(data.docs, 2)
        if len(data.docs[src].tags & data.docs[dst].tags) > 1
    ]
    return [
        (doc_id, min(members), len(members))
        for members in ranking.components(data.docs, edges)
        for doc_id in members
    ]


def _rouge_n_f1(doc, candidate, reference, n):
    candidate_ngrams, reference_ngrams = (
        Counter(
            ngram
            for idx in sent_idxs
            for ngram in zip(
                *([t.term for t in doc.sentences[idx][k:]] for k in range(n))
            )
        )
        for sent_idxs in (candidate, reference)
    )
    return (
        2
        * (candidate_ngrams & reference_ngrams).total()
        / (candidate_ngrams.total() + reference_ngrams.total() or 1)
    )


def _join_marks_to_docs(data):
    return [
        (mark, data.docs[mark.doc_id])
        for mark in data.table("editor_marks")
        if mark.doc_id in data.docs
    ]


def summary_agreement(data):
    for mark, doc in _join_marks_to_docs(data):
        if gold := set(mark.sent_idxs or []) & set(doc.sentences):
            for method, candidate in (
                ("ranked", doc.chosen),
                ("lead", list(doc.sentences)[: len(doc.chosen)]),
            ):
                rouge_scores = (_rouge_n_f1(doc, candidate, gold, n) for n in (1, 2))
                yield mark.mark_id, method, mark.doc_id, len(
                    gold & set(candidate)
                ), *rouge_scores


def normalize_phrases(phrases):
    return {phrase.lower().strip(" ") for phrase in phrases or [] if phrase is not None}


def phrase_agreement(data):
    for mark, doc in _join_marks_to_docs(data):
        if gold := normalize_phrases(mark.phrases) - {""}:
            for method, legacy in (("default", False), ("compat", True)):
                predicted = normalize_phrases(
                    [phrase.phrase for phrase in doc.distinct_phrases(legacy)[:5]]
                )
                hits = len(gold & predicted)
                yield mark.mark_id, method, mark.doc_id, len(gold), len(
                    predicted
                ), hits, 2 * hits / (len(gold) + len(predicted))


def learn_lexicon(data):
    tokens = (token for doc in data.docs.values() for token in doc.tokens)
    for term, occurrences in group_by(tokens, lambda token: token.term).items():
        counts = Counter((token.tag, token.lemma) for token in occurrences)
        most_common = min(
            counts, key=lambda annotation: (-counts[annotation], annotation)
        )
        yield "en", term, *most_common, len(occurrences), len(counts), counts[
            most_common
        ] / len(occurrences)


def summarize_with_scores(data):
    for doc_id, doc in data.docs.items():
        sentences = [
            {
                "sent_idx": idx,
                "score": round(doc.scores[idx] + 1e-10, 6),
                "display": doc.display(idx),
            }
            for idx in doc.head(doc.ranking)
        ]
        phrases = [
            {
                "start_idx": phrase.start_idx,
                "score": round(phrase.score + 1e-10, 6),
                "phrase": phrase.phrase,
            }
            for phrase in doc.phrases()
        ]
        yield doc_id, *doc.summary[:3], sentences, phrases


def annotator_agreement(data):
    def get_compared_fields(doc):
        words = [token.word for token in doc.tokens]
        lemmas = [noun.lemma for noun in doc.nouns]
        return (
            words,
            list(map(doc.joined, doc.sentences)),
            lemmas,
            doc.summary.summary,
            doc.summary.phrases[:5],
        )

    def f1(gold, predicted):
        return (
            2 * (Counter(gold) & Counter(predicted)).total() / len(gold + predicted)
            if gold + predicted
            else None
        )

    for row in data.table("doc_texts"):
        if row.text is not None and row.doc_id in data.docs:
            doc_pair = data.docs[row.doc_id], data.article(row.text)
            decisions = {(doc.summary.reduction or 0) > 0.5 for doc in doc_pair}
            yield row.doc_id, *(len(doc.tokens) for doc in doc_pair), *map(
                f1, *map(get_compared_fields, doc_pair)
            ), len(decisions) > 1
