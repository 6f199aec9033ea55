"""DuckDB reference queries over token rows, used by tests to verify the output of the corpus jobs.

DuckDB lowercases each character independently, so it differs from the jobs on a final Greek sigma and a dotted capital I.
"""


def _build_query(steps: list[str], final_select: str) -> str:
    return f"WITH RECURSIVE {','.join(steps)} {final_select}"


def _pagerank_cte(name: str, vertices: str, edges: str) -> str:
    """Build the PageRank CTE ``name(graph, vertex, score)`` from ``(graph, vertex)`` and ``(graph, src, dst)`` queries."""
    return f"""
    {name}_links(graph, src, dst) AS ({edges}),
    {name}_shares AS (SELECT *, count(*) OVER (PARTITION BY graph, src) AS degree FROM {name}_links),
    {name}_increments(graph, vertex, amount) AS (
        SELECT *, 0.15::DOUBLE FROM ({vertices})
        UNION ALL
        SELECT e.graph, e.dst, sum(0.85 * i.amount / e.degree)
        FROM {name}_increments i JOIN {name}_shares e ON e.graph = i.graph AND e.src = i.vertex
        WHERE i.amount > 0.001 GROUP BY ALL),
    {name} AS (SELECT graph, vertex, sum(amount) AS score FROM {name}_increments GROUP BY ALL)"""


def _keyword_graph_ctes(words: str) -> list[str]:
    """Build the ``terms``, ``edges``, ``scored`` (per occurrence) and ``runs`` CTEs from a query of candidate tokens."""
    graph_ctes = f"""
    words AS ({words}),
    terms AS (
        SELECT doc_id, term, arg_min(lemma, word_idx) AS lemma, min(word_idx) AS first_idx,
            count(*)::INT AS n_occurrences
        FROM words GROUP BY ALL),
    reach AS (SELECT *, word_idx + unnest([-2, -1, 1, 2]) AS neighbour FROM words),
    edges AS (
        SELECT DISTINCT a.doc_id, a.term AS src, b.term AS dst, 'near' AS kind
        FROM reach a JOIN words b ON a.doc_id = b.doc_id AND a.neighbour = b.word_idx AND a.lemma <> b.lemma
        UNION ALL
        SELECT doc_id, a.term, b.term, 'lemma'
        FROM terms a JOIN terms b USING (doc_id, lemma) WHERE a.term <> b.term)"""
    run_ctes = """
    scored AS (SELECT words.*, score FROM words JOIN term_scores ON graph = doc_id AND vertex = term),
    runs AS (
        SELECT doc_id, min(word_idx) AS start_idx, count(*)::INT AS n_words,
            string_agg(word, ' ' ORDER BY word_idx) AS phrase, sum(score) AS score
        FROM (SELECT *, word_idx - row_number() OVER (PARTITION BY doc_id ORDER BY word_idx) AS run FROM scored)
        GROUP BY doc_id, run)"""
    score_ctes = _pagerank_cte(
        "term_scores",
        "SELECT doc_id, term FROM terms",
        "SELECT doc_id, src, dst FROM edges",
    )
    return [graph_ctes, score_ctes, run_ctes]


def _rank_expr(
    tie_breaker: str, partition_by: str = "doc_id", by: str = "score"
) -> str:
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY round({by} + 1e-10, 6) DESC, {tie_breaker}))::INT"


_TOKEN_CTES = ["""
    stored AS (
        SELECT doc_id, (generate_subscripts(sentences, 1) - 1)::INT AS sent_idx, unnest(sentences) AS s
        FROM annotated_docs),
    places AS (
        SELECT *, 1 + unnest(range(least(len(s.words), len(s.tags), len(s.lemmas)))) AS place
        FROM stored WHERE s.words IS NOT NULL AND s.tags IS NOT NULL AND s.lemmas IS NOT NULL),
    tokens AS (
        SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY sent_idx, place) - 1)::INT AS word_idx,
            sent_idx, coalesce(s.words[place], '') AS word, coalesce(s.tags[place], '') AS tag,
            coalesce(s.lemmas[place], '') AS lemma, lower(word) AS term, starts_with(tag, 'NN') AS is_noun
        FROM places)"""]
_SENTENCE_CTES = [
    *_TOKEN_CTES,
    """
    sentences AS (
        SELECT doc_id, sent_idx, count(*)::INT AS n_tokens, count_if(is_noun)::INT AS n_nouns,
            string_agg(word, ' ' ORDER BY word_idx) AS joined,
            joined.replace('`` ', '"').replace($$ ''$$, '"').replace(' ,', ',').replace(' .', '.')
                .replace($$ '$$, $$'$$).replace($$ n't$$, $$n't$$).replace('-LRB- ', '(').replace(' -RRB-', ')')
                AS display
        FROM tokens GROUP BY doc_id, sent_idx),
    sentence_links AS (
        SELECT doc_id, a.sent_idx AS src, b.sent_idx AS dst, count(*) AS matches
        FROM tokens a JOIN tokens b USING (doc_id, lemma)
        WHERE a.is_noun AND b.is_noun AND a.sent_idx <> b.sent_idx GROUP BY ALL)""",
    _pagerank_cte(
        "centrality",
        "SELECT doc_id, sent_idx FROM sentences",
        "SELECT doc_id, src, dst FROM sentence_links",
    ),
    f"""
    ranked AS (
        SELECT sentences.*, score, {_rank_expr("sent_idx")} AS rank,
            (sum(n_tokens) OVER (PARTITION BY doc_id))::BIGINT AS doc_tokens
        FROM sentences JOIN centrality ON graph = doc_id AND vertex = sent_idx),
    chosen AS (SELECT * FROM ranked WHERE rank <= if(doc_tokens < 750, 3, 4)),
    summaries AS (
        SELECT doc_id, coalesce(max(doc_tokens), 0) AS doc_word_count,
            coalesce(sum(n_tokens), 0)::BIGINT AS summ_word_count, 1 - sum(n_tokens) / max(doc_tokens) AS reduction,
            coalesce(list(display ORDER BY sent_idx) FILTER (display IS NOT NULL), []) AS summary
        FROM annotated_docs LEFT JOIN chosen USING (doc_id) GROUP BY doc_id)""",
]
_DOCUMENT_KEYWORD_CTES = [
    *_TOKEN_CTES,
    *_keyword_graph_ctes("SELECT * FROM tokens WHERE is_noun"),
]
_SUMMARY_PHRASE_CTES = [
    *_SENTENCE_CTES,
    *_keyword_graph_ctes(
        "SELECT * FROM tokens SEMI JOIN chosen USING (doc_id, sent_idx) WHERE is_noun"
    ),
    f"""
    phrases AS (SELECT *, {_rank_expr("start_idx DESC")} AS rank FROM runs),
    firsts AS (
        SELECT doc_id, {_rank_expr("start_idx DESC")} AS rank, phrase, score, start_idx
        FROM (FROM phrases QUALIFY rank = min(rank) OVER (PARTITION BY doc_id, phrase))),
    dated_tags AS (
        SELECT DISTINCT doc_id, site, published_at AT TIME ZONE 'UTC' AS published, lower(phrase) AS phrase
        FROM firsts JOIN annotated_docs USING (doc_id) WHERE rank <= 5 AND published_at IS NOT NULL)""",
]

FLATTEN_TOKENS = _build_query(_TOKEN_CTES, "SELECT * FROM tokens")
FILTER_POS = _build_query(
    _TOKEN_CTES, "SELECT * EXCLUDE is_noun FROM tokens WHERE is_noun"
)
TOKEN_NEIGHBORS = _build_query(
    _TOKEN_CTES,
    """
    SELECT doc_id, word_idx, term,
        coalesce(list(word) OVER (reading ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING), []) AS left_words,
        coalesce(list(word) OVER (reading ROWS BETWEEN 1 FOLLOWING AND 2 FOLLOWING), []) AS right_words
    FROM tokens WINDOW reading AS (PARTITION BY doc_id ORDER BY word_idx) QUALIFY is_noun""",
)
LEARN_LEXICON = _build_query(
    _TOKEN_CTES,
    """
    SELECT 'en' AS lang, term, tag, lemma, (sum(n) OVER readings)::BIGINT AS n_tokens,
        (count(*) OVER readings)::INT AS n_readings, n / n_tokens AS share
    FROM (SELECT term, tag, lemma, count(*) AS n FROM tokens GROUP BY ALL)
    WINDOW readings AS (PARTITION BY term) QUALIFY row_number() OVER (readings ORDER BY n DESC, tag, lemma) = 1""",
)

ASSEMBLE_SENTENCES = _build_query(_SENTENCE_CTES, "SELECT * FROM sentences")
SENTENCE_EDGES = _build_query(
    _SENTENCE_CTES,
    """
    SELECT e.*, matches / coalesce(nullif(ln(a.n_nouns) + ln(b.n_nouns), 0), 1) AS similarity
    FROM sentence_links e
    JOIN sentences a ON a.doc_id = e.doc_id AND a.sent_idx = src
    JOIN sentences b ON b.doc_id = e.doc_id AND b.sent_idx = dst""",
)
RANK_SENTENCES = _build_query(
    _SENTENCE_CTES, "SELECT doc_id, sent_idx, score, rank FROM ranked"
)
TOP_SENTENCES = _build_query(
    _SENTENCE_CTES,
    """
    SELECT doc_id, sent_idx, score, rank,
        (row_number() OVER (PARTITION BY doc_id ORDER BY sent_idx))::INT AS reading_order, display
    FROM chosen""",
)
CHRONOLOGICAL_SUMMARY = _build_query(_SENTENCE_CTES, "SELECT * FROM summaries")
SITE_SUMMARY_PROFILE = _build_query(
    _SENTENCE_CTES,
    """
    SELECT site, count(*) AS n_docs, count(*) FILTER (reduction > 0.5) AS n_publishable,
        sum(doc_word_count)::BIGINT AS doc_tokens, sum(summ_word_count)::BIGINT AS summ_tokens,
        median(reduction) AS median_reduction, sum(n_leading) / sum(len(summary)) AS lead_share
    FROM summaries JOIN annotated_docs USING (doc_id) JOIN (
        SELECT doc_id, count(rank) AS n_leading
        FROM (FROM sentences QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY sent_idx) <= 3)
        LEFT JOIN chosen USING (doc_id, sent_idx) GROUP BY doc_id) USING (doc_id)
    WHERE site IS NOT NULL GROUP BY site""",
)

DISTINCT_TERMS = _build_query(_DOCUMENT_KEYWORD_CTES, "SELECT * FROM terms")
KEYWORD_EDGES = _build_query(_DOCUMENT_KEYWORD_CTES, "SELECT * FROM edges")
COOCCURRENCE_EDGES = _build_query(
    _DOCUMENT_KEYWORD_CTES, "SELECT doc_id, src, dst FROM edges WHERE kind = 'near'"
)
COMMON_STEM_EDGES = _build_query(
    _DOCUMENT_KEYWORD_CTES, "SELECT doc_id, src, dst FROM edges WHERE kind = 'lemma'"
)
RANK_KEYWORDS = _build_query(
    _DOCUMENT_KEYWORD_CTES,
    f"""
    SELECT terms.*, score, {_rank_expr("first_idx")} AS rank
    FROM terms JOIN term_scores ON graph = doc_id AND vertex = term""",
)
DISTINCTIVE_KEYWORDS = _build_query(
    _DOCUMENT_KEYWORD_CTES,
    f"""
    SELECT doc_id, {_rank_expr("first_idx", by="weight")} AS rank, term, n_docs, weight FROM (
        SELECT *, count(*) OVER (PARTITION BY term) AS n_docs,
            score * ln((SELECT count(DISTINCT doc_id) FROM terms) / n_docs) AS weight
        FROM terms JOIN term_scores ON graph = doc_id AND vertex = term)
    QUALIFY rank <= 10""",
)
CORPUS_KEYWORD_RANK = _build_query(
    [
        *_DOCUMENT_KEYWORD_CTES,
        "pooled AS (SELECT DISTINCT src, dst, kind FROM edges)",
        _pagerank_cte(
            "corpus",
            "SELECT DISTINCT 0, term FROM terms",
            "SELECT 0, src, dst FROM pooled",
        ),
    ],
    """
    SELECT term, count(*) AS n_docs, (SELECT count(*) FROM pooled WHERE src = term) AS out_degree, score
    FROM terms JOIN corpus ON vertex = term GROUP BY term, score""",
)
CONSECUTIVE_RUNS = _build_query(_DOCUMENT_KEYWORD_CTES, "SELECT * FROM runs")
NOUN_ADJECTIVE_RUNS = _build_query(
    [
        *_TOKEN_CTES,
        *_keyword_graph_ctes(
            "SELECT * FROM tokens WHERE is_noun OR starts_with(tag, 'JJ')"
        ),
    ],
    "SELECT * FROM runs",
)

SUMMARY_KEYWORDS = _build_query(
    _SUMMARY_PHRASE_CTES,
    f"SELECT doc_id, word_idx, word, score, {_rank_expr('word_idx')} AS rank FROM scored",
)
EXTRACT_PHRASES = _build_query(_SUMMARY_PHRASE_CTES, "SELECT * FROM phrases")
DISTINCT_PHRASES = _build_query(_SUMMARY_PHRASE_CTES, "SELECT * FROM firsts")
TOP_PHRASES = _build_query(_SUMMARY_PHRASE_CTES, "SELECT * FROM firsts WHERE rank <= 5")
SUMMARIZE_ANNOTATED = _build_query(
    _SUMMARY_PHRASE_CTES,
    """
    SELECT *, coalesce((SELECT list(phrase ORDER BY rank) FROM firsts WHERE doc_id = summaries.doc_id), []) AS phrases
    FROM summaries""",
)
PHRASE_INDEX = _build_query(
    _SUMMARY_PHRASE_CTES,
    """
    SELECT phrase, count(*) AS n_docs, sum(score) AS total_score,
        list(doc_id ORDER BY round(score + 1e-10, 6) DESC, doc_id)[:10] AS top_docs
    FROM (SELECT lower(phrase) AS phrase, doc_id, max(score) AS score FROM phrases GROUP BY ALL) GROUP BY phrase""",
)
TRENDING_PHRASES = _build_query(
    [
        *_SUMMARY_PHRASE_CTES,
        """
        weekly AS (
            SELECT date_trunc('week', published)::DATE AS week_start, phrase, count(*) AS n
            FROM dated_tags GROUP BY ALL),
        gains AS (
            SELECT a.week_start, a.phrase, a.n AS n_docs, coalesce(b.n, 0) AS prev_docs, n_docs - prev_docs AS gain
            FROM weekly a LEFT JOIN weekly b ON a.phrase = b.phrase AND a.week_start = b.week_start + 7)""",
    ],
    f"""
    SELECT week_start, {_rank_expr("n_docs DESC, phrase", "week_start", "gain")} AS rank, phrase, n_docs, prev_docs, gain
    FROM gains WHERE gain > 0 QUALIFY rank <= 20""",
)
PHRASE_COUNTS_STREAM = _build_query(
    _SUMMARY_PHRASE_CTES,
    """
    SELECT published::DATE AS published_day, phrase, count(*) AS n_docs, count(DISTINCT site) AS n_sites,
        min(published) AS first_published
    FROM dated_tags GROUP BY ALL""",
)
