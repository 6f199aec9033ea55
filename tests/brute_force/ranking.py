"""Reference graphs, scores and summary for a single document, computed from explicit edge lists."""

import math
from collections import Counter, defaultdict, namedtuple
from functools import cached_property
from itertools import permutations

Token = namedtuple("Token", "word_idx sent_idx word tag lemma term is_noun")
Phrase = namedtuple("Phrase", "start_idx n_words phrase score")


def round_score(score):
    return round(score + 1e-10, 6)


def pagerank(vertices, edges, start=None, weights=None):
    outgoing = defaultdict(list)
    for src, dst in edges:
        outgoing[src].append((dst, weights[src, dst] if weights else 1))
    out_weights = {
        src: sum(weight for _, weight in targets) for src, targets in outgoing.items()
    }
    deltas = start or dict.fromkeys(vertices, 0.15)
    scores = dict(deltas)
    while deltas:
        next_deltas = defaultdict(float)
        for src, delta in deltas.items():
            if delta > 0.001:
                for dst, weight in outgoing[src]:
                    next_deltas[dst] += 0.85 * delta * weight / out_weights[src]
        for vertex, contribution in next_deltas.items():
            scores[vertex] += contribution
        deltas = next_deltas
    return scores


def build_overlap_edges(keys_by_vertex):
    key_sets = {vertex: set(keys) for vertex, keys in keys_by_vertex.items()}
    return [
        (src, dst)
        for src, dst in permutations(key_sets, 2)
        if not key_sets[src].isdisjoint(key_sets[dst])
    ]


def rank_by_score(scores):
    return sorted(scores, key=lambda vertex: (-round_score(scores[vertex]), vertex))


def components(vertices, edges):
    neighbors = defaultdict(set)
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    unvisited = set(vertices)
    while unvisited:
        members = frontier = {unvisited.pop()}
        while frontier:
            frontier = (
                set().union(*(neighbors[vertex] for vertex in frontier)) - members
            )
            members = members | frontier
        unvisited -= members
        yield members


def first_occurrences(words):
    return {word.term: word for word in reversed(words)}


def build_keyword_edges(words, window=2, listed=None):
    """Build edges among candidate ``words``; if ``listed`` is given, look up neighbors by position in that list."""
    if listed is None:
        by_idx = {word.word_idx: word for word in words}
    else:
        by_idx = {
            position: token for position, token in enumerate(listed) if token.is_noun
        }
    cooccurrence_edges = {
        (word.term, by_idx[word.word_idx + offset].term, "near")
        for word in words
        for offset in range(-window, window + 1)
        if offset
        and word.word_idx + offset in by_idx
        and by_idx[word.word_idx + offset].lemma != word.lemma
    }
    terms_by_lemma = defaultdict(list)
    for word in first_occurrences(words).values():
        terms_by_lemma[word.lemma].append(word.term)
    return sorted(cooccurrence_edges) + [
        (*pair, "lemma")
        for terms in terms_by_lemma.values()
        for pair in permutations(terms, 2)
    ]


def term_scores(words, window=2, listed=None):
    return pagerank(
        first_occurrences(words),
        [edge[:2] for edge in build_keyword_edges(words, window, listed)],
    )


def find_consecutive_runs(words):
    runs = []
    for word in words:
        if runs and runs[-1][-1].word_idx + 1 == word.word_idx:
            runs[-1].append(word)
        else:
            runs.append([word])
    return runs


def phrases(words, scores):
    return [
        Phrase(
            run[0].word_idx,
            len(run),
            " ".join(word.word for word in run),
            sum(scores[word.term] for word in run),
        )
        for run in find_consecutive_runs(words)
    ]


class Document:
    def __init__(self, raw_sentences):
        self.stored = raw_sentences or []
        self.tokens, self.sentences = [], {}
        for sent_idx, sentence in enumerate(self.stored):
            for values in zip(
                *(
                    (sentence or {}).get(name) or []
                    for name in ("words", "tags", "lemmas")
                )
            ):
                word, tag, lemma = (value or "" for value in values)
                token = Token(
                    len(self.tokens),
                    sent_idx,
                    word,
                    tag,
                    lemma,
                    word.lower(),
                    tag.startswith("NN"),
                )
                self.tokens.append(token)
                self.sentences.setdefault(sent_idx, []).append(token)
        self.nouns = [token for token in self.tokens if token.is_noun]
        self.lemmas = {
            idx: [t.lemma for t in tokens if t.is_noun]
            for idx, tokens in self.sentences.items()
        }

    def joined(self, sent_idx):
        return " ".join(token.word for token in self.sentences[sent_idx])

    def display(self, sent_idx):
        text = self.joined(sent_idx).replace("`` ", '"').replace(" ''", '"')
        for suffix in (",", ".", "'", "n't"):
            text = text.replace(f" {suffix}", suffix)
        return text.replace("-LRB- ", "(").replace(" -RRB-", ")")

    def size(self, sent_idxs):
        return sum(len(self.sentences[idx]) for idx in sent_idxs)

    def head(self, ranking):
        return ranking[: 3 if len(self.tokens) < 750 else 4]

    @cached_property
    def edges(self):
        return build_overlap_edges(self.lemmas)

    @cached_property
    def similarities(self):
        counts = {idx: Counter(lemmas) for idx, lemmas in self.lemmas.items()}
        similarities = {}
        for src, dst in self.edges:
            matches = sum(counts[dst][lemma] for lemma in self.lemmas[src])
            similarities[src, dst] = matches, matches / (
                math.log(len(self.lemmas[src]) * len(self.lemmas[dst])) or 1
            )
        return similarities

    @cached_property
    def scores(self):
        return pagerank(self.sentences, self.edges)

    @cached_property
    def ranking(self):
        return rank_by_score(self.scores)

    @cached_property
    def chosen(self):
        return sorted(self.head(self.ranking))

    @cached_property
    def term_scores(self):
        return term_scores(self.nouns)

    def ranked_terms(self, scores):
        first_by_term = first_occurrences(self.nouns)
        return sorted(
            first_by_term.values(),
            key=lambda word: (-round_score(scores[word.term]), word.word_idx),
        )

    def summary_keywords(self, legacy=False):
        summary_tokens = [token for idx in self.chosen for token in self.sentences[idx]]
        nouns = [token for token in summary_tokens if token.is_noun]
        return nouns, term_scores(nouns, listed=summary_tokens if legacy else None)

    def phrases(self, legacy=False):
        candidates = phrases(*self.summary_keywords(legacy))
        return sorted(
            candidates[:-1] if legacy else candidates,
            key=lambda phrase: (-round_score(phrase.score), -phrase.start_idx),
        )

    def distinct_phrases(self, legacy=False):
        first_by_text = {}
        for phrase in self.phrases(legacy):
            first_by_text.setdefault(phrase.phrase, phrase)
        return list(first_by_text.values())

    @cached_property
    def tags(self):
        return {text.lower() for text in self.summary.phrases[:5]}

    @cached_property
    def summary(self):
        doc_length = len(self.tokens)
        summary_length = self.size(self.chosen)
        phrase_texts = [phrase.phrase for phrase in self.distinct_phrases()]
        return Summary(
            doc_length,
            summary_length,
            1 - summary_length / doc_length if doc_length else None,
            [self.display(idx) for idx in self.chosen],
            phrase_texts,
        )


Summary = namedtuple(
    "Summary", "doc_word_count summ_word_count reduction summary phrases"
)
