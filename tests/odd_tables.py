"""Small edge-case input tables with nulls, duplicates, ties, hot keys and boundary values for every rule.

All content, including the malformed HTML and corrupt JSON, is synthetic test data.
"""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gistmill.sources.schemas import TABLE_SCHEMAS

# Start on a Sunday night so that a few hours of data cross both a day and a week boundary.
START_TIME = datetime(2024, 1, 7, 22, 0, tzinfo=UTC)
NOUNS = "river Rivers silt delta Delta farm farms rice price bank Banks banks émbo ギジ ΟΔΟΣ flood dam canal".split()
NON_NOUN_TAGS = {
    "the": "DT",
    "of": "IN",
    "wide": "JJ",
    "wider": "JJR",
    "carry": "VB",
    ",": ",",
    "n't": "RB",
    "``": "``",
}
LEXICON = [
    ("en", word, tag, word) for word, tag in NON_NOUN_TAGS.items() if word[0].isalpha()
] + [
    ("en", "mice", "NNS", "mouse"),
    ("en", "is", "VBZ", "be"),
    ("fr", "le", "DT", "le"),
    ("fr", "rice", "VB", "ricer"),
]
EDGE_CASE_TEXTS = [
    "",
    "   ",
    " \t\r\n \ufeff ",
    '\ufeff"Mr. Smith can’t go," Mrs. O’Neil said. (Really!) “Why?” she’d ask... Dr.No paid $1,250.75.\r\n',
    "U.S.'s n't 's a-n't don't've 3.5's 35's ISN'T e.g.x a.b. 1.a.b. x--y -z- rock'n'roll 'quoted' xMr. Inc.Corp.",
    'end.Next said."Then U.S.Army é.É a.Bc.D 𝐚.𝐀 ("in") x"y" ""',
    "no stop at all",
    ". ! ? ) start . ” ) ! next ' after . '' ``",
    "été \u0301mark 😀s 😀 𝐚𝐛𝐜s 𝐚𝐛s ٣٤ ²³ Ⅷ bus boss buses 4x4s _under_ mice İstanbul ΟΔΟΣ\u001cx\u0085y",
    "a-" * 20_000 + "end " + "1." * 20_000 + "1 " + "q." * 20_000,
]
EDGE_CASE_PAGES = [
    None,
    "",
    "no tags &amp;lt; &#65;&#x42;&#X43;&#0068; &#0; &#xD800; &#1114112; &#99999999999999999999; &zork; &AMP; &amp",
    "<p>one&#10;line&nbsp; \n x&#xFEFF;y &#128512;<BR/>two<pre>three</pre><h7>four<H6 id=x>five</p >six",
    "<main>outer<ARTICLE id='a'>first<!-- </article> --><script>'</article>'</SCRIPT>on</Article><article>second",
    "<body><nav><nav>a</nav>b</nav>c<nav-bar>d</nav-bar><articles>e<footer>never closed",
    "<body>a<!-- never closed <p>b",
    "<script><!--</script>shown<!--<script>-->too<style>p>b{}</style>",
    "<body>if 1 < 2 <p>then</p> cut <b",
    "<body>before<a title='<article>'>link</a><a title='<script>'>after</body>behind",
    "<main>text<article",
]
BASE_POST = {
    "post_id": "a",
    "url": "https://x.example/ü",
    "is_self": False,
    "created_at": 5,
}
BASE_POLL = {"feed_id": 1, "polled_at": 1_704_067_200, "posts": [BASE_POST]}
EDGE_CASE_POLLS = [
    {},
    {"posts": None},
    {"posts": []},
    {
        "posts": [
            None,
            {},
            BASE_POST,
            BASE_POST,
            {"post_id": None, "more": {"deep": [1]}},
        ],
        "extra": [{"x": 1.5}],
    },
    {"polled_at": -1, "_unfit": "x", "values": 1, "seal": 2},
    *({"feed_id": value} for value in (None, "1", "", 1.0, 1.5, True, [1], {})),
    *(
        {"posts": value}
        for value in (
            BASE_POST,
            "",
            "[]",
            0,
            False,
            [1],
            ["a"],
            [""],
            [[]],
            [BASE_POST, True],
        )
    ),
    *(
        {"posts": [BASE_POST | overrides]}
        for overrides in (
            {"post_id": 7},
            {"title": {}},
            {"url": []},
            {"subreddit": False},
        )
    ),
    *(
        {"posts": [BASE_POST | overrides]}
        for overrides in (
            {"is_self": 0},
            {"is_self": "true"},
            {"created_at": "5"},
            {"created_at": 5.0},
        )
    ),
]
VALID_POLL_JSON = '{"feed_id":9,"poll_seq":9,"polled_at":9}'
EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        "<html>Bad gateway</html>",
        '{"error":503}',
        VALID_POLL_JSON[:-1],
    ),
    *(
        f"[{VALID_POLL_JSON}]",
        f"{VALID_POLL_JSON}{VALID_POLL_JSON}",
        f"{VALID_POLL_JSON},{VALID_POLL_JSON}",
        f"{VALID_POLL_JSON} x",
        f"{VALID_POLL_JSON},",
        f"{VALID_POLL_JSON}]}}",
        f'{VALID_POLL_JSON}],"x":[1',
    ),
    *(
        VALID_POLL_JSON.replace('"', "'"),
        VALID_POLL_JSON.replace("9}", "09}"),
        VALID_POLL_JSON.replace("9}", "9e0}"),
        VALID_POLL_JSON.replace("9}", '9,"x":NaN}'),
    ),
    *(
        VALID_POLL_JSON.replace("feed_id", "FEED_ID"),
        VALID_POLL_JSON.replace("9}", '9,"x":"\t"}'),
        VALID_POLL_JSON.replace("9}", '9,"x":"\\q"}'),
    ),
    *(
        f" \n{VALID_POLL_JSON}\r\n",
        VALID_POLL_JSON.replace("feed_id", "feed\\u005fid"),
        VALID_POLL_JSON.replace("9}", '9,"poll_seq":10}'),
    ),
]


def make_sentence(words, tags, lemmas):
    return {"words": words, "tags": tags, "lemmas": lemmas}


class EdgeCaseTables:
    """Seeded test data generator. Each public method returns the rows for the table of the same name."""

    def __init__(self, seed):
        self._random = random.Random(seed)
        self._pick = self._random.choice
        self._urls = [f"https://site{n % 4}.example/story/{n}" for n in range(14)]
        self._urls += [
            "HTTP://Site0.example:80/x",
            "https://site1.example?imgur",
            "https://site2.example/Twitter#a",
        ]
        self._posts = [self._post(n) for n in range(150)]

    def _instant(self):
        return START_TIME + timedelta(
            minutes=5 * self._random.randrange(60),
            seconds=self._pick([0, 0, 1, 59, 240, 299]),
        )

    def _repeated(self, rows):
        rows = rows + self._random.sample(rows, len(rows) // 8) + [rows[3]] * 10
        return self._random.sample(rows, len(rows))

    def _words(self, count):
        rare_words = [f"word{self._random.randrange(60)}" for _ in range(12)]
        return self._random.choices(
            [*NOUNS, *NON_NOUN_TAGS, *NON_NOUN_TAGS, *rare_words], k=count
        )

    def _prose(self, n_words, sentence_words=9):
        separators = [" "] * sentence_words + [". ", '." ', ".Next "]
        return "".join(
            word + self._pick(separators) for word in self._words(n_words)
        ).rstrip()

    def _sentence(self, size=None):
        words = self._words(size or self._random.randint(1, 12))
        tags = [
            NON_NOUN_TAGS.get(word) or self._pick(["NN", "NN", "NNS", "NNP", "nn"])
            for word in words
        ]
        return make_sentence(
            words,
            tags,
            [
                self._pick([word.lower().removesuffix("s")] * 5 + [word])
                for word in words
            ],
        )

    def _damaged(self):
        valid_sentence = self._sentence(5)
        field = self._pick(list(valid_sentence))
        return self._pick(
            [
                None,
                *(
                    valid_sentence | {field: value}
                    for value in (None, [], valid_sentence[field][:2], [None] * 7)
                ),
            ]
        )

    def _post(self, index):
        edge_case_urls = [
            None,
            "",
            "ftp://site0.example/a",
            "http://",
            " https://site0.example",
            "https://unfetched.example",
            "reddit",
        ]
        return {
            "post_id": f"p{index}",
            "subreddit": self._pick(
                ["news", "news", "worldnews", "News", "pets", "*", "", None]
            ),
            "title": self._pick([f"title {index}", None]),
            "url": self._pick([self._urls[0]] * 12 + self._urls + edge_case_urls),
            "is_self": self._pick([False] * 6 + [None, True]),
            "created_at": None if index % 17 == 5 else self._instant(),
        }

    def lexicon(self):
        return [dict(zip(("lang", "term", "tag", "lemma"), entry)) for entry in LEXICON]

    def annotated_docs(self):
        docs = [
            None,
            [],
            [None],
            [make_sentence(None, None, None)],
            [make_sentence(["of", "the"], ["IN", "DT"], ["of", "the"])] * 5,
        ]
        docs += [
            [self._sentence(107) for _ in range(7)],
            [self._sentence(125) for _ in range(6)],
        ]
        docs += [
            [make_sentence(["x"], ["NN"], ["x"])] * 2,
            [make_sentence([None, "a b", "a", "b"], ["NN"] * 4, [None] * 4)],
        ]
        docs += [
            [
                make_sentence(["a", "b"], ["NN", "NN"], [f"link{n}", f"link{n + 1}"])
                for n in range(300)
            ]
        ]
        docs += [
            [
                self._damaged() if self._random.random() < 0.15 else self._sentence()
                for _ in range(self._random.randint(1, 14))
            ]
            for _ in range(32)
        ]
        docs += [docs[-1]] * 20
        return [
            {
                "doc_id": 7 * i - 21,
                "site": self._pick(
                    [
                        "big.example",
                        "big.example",
                        "Big.example",
                        "small.example",
                        "",
                        None,
                    ]
                ),
                "story_id": self._pick([1, 1, 1, 2, 3, -4, None, 100 + i]),
                "title": self._pick(
                    [None, "", " RIVER delta,  Silt\tbanks ", "ΟΔΟΣ rice"]
                ),
                "published_at": (
                    None
                    if i % 9 == 4
                    else self._instant() + timedelta(days=self._pick([0, 0, 7, 28]))
                ),
                "landed_at": self._instant(),
                "sentences": sentences,
            }
            for i, sentences in enumerate(docs)
        ]

    def editor_marks(self):
        phrases = [None, "", " ", "absent", " River ", "rice price", *NOUNS]
        return [
            {
                "mark_id": mark_id,
                "doc_id": self._pick(
                    [
                        70,
                        7 * self._random.randrange(-4, 60),
                        7 * self._random.randrange(-4, 60),
                    ]
                ),
                "sent_idxs": (
                    None
                    if mark_id % 11 == 0
                    else self._random.choices([None, -1, 999, *range(6)], k=mark_id % 5)
                ),
                "phrases": (
                    None
                    if mark_id % 13 == 0
                    else self._random.choices(phrases, k=mark_id % 7)
                ),
            }
            for mark_id in range(90)
        ]

    def doc_texts(self):
        bodies = [
            None,
            *EDGE_CASE_TEXTS,
            *(self._prose(n_words) for n_words in (20, 90, 400, 900)),
        ]
        return [
            {"doc_id": doc_id, "text": body}
            for doc_id, body in [*enumerate(bodies), (10**9, "Unknown.")]
        ]

    def article_files(self):
        names = [
            "_hidden.txt",
            ".dotted",
            "a:b.txt",
            "50% + [x]*{y}.txt",
            "é 1.txt",
            "a%20b.txt",
            "x=1",
            "zipped.gz",
        ]
        names += [
            " padded ",
            "what?#.txt",
            "back\\slash",
            "two\nlines",
            "n" * 255,
            "_metadata",
            "_empty",
        ]
        texts = [self._prose(self._random.randint(5, 90)) for _ in names[1:]] + [""]
        files = [
            *zip(names, texts),
            *((f"{i}.txt", text) for i, text in enumerate(EDGE_CASE_TEXTS)),
        ]
        return [{"file_name": name, "body": text} for name, text in files]

    def documents(self):
        texts = [
            None,
            *EDGE_CASE_TEXTS,
            *[self._prose(60) + " le mice"] * 5,
            self._prose(900),
        ]
        langs = ["en", "fr", "EN", "xx", None]
        return [
            {"doc_id": doc_id, "text": text, "lang": langs[doc_id % 5]}
            for doc_id, text in enumerate(texts)
        ]

    def stored_pages(self):
        pages = EDGE_CASE_PAGES + [
            f"<nav>menu</nav><article><p>{self._prose(n_words)}</article>"
            for n_words in (300, 301, 500)
        ]
        return [
            {
                "page_id": page_id,
                "url": self._urls[page_id % 3],
                "fetched_at": START_TIME,
                "html": html,
            }
            for page_id, html in enumerate(pages)
        ]

    def article_fetches(self):
        edge_case_articles = [
            None,
            "",
            self._prose(300),
            self._prose(301),
            self._prose(350, 2000),
            " " * 400 + "\t",
            *EDGE_CASE_TEXTS[3:6],
        ]
        fetches = [
            *zip(self._urls[1:], edge_case_articles),
            (self._urls[6], " " * 500 + "\n"),
            (self._urls[2], None),
        ]
        for _ in range(45):
            n_words = self._pick([0, 20, 101, 150, 250, 320, 400, 400, 520, 800])
            fetches.append(
                (
                    self._pick([self._urls[0]] * 5 + self._urls[8:]),
                    self._prose(n_words) if n_words else None,
                )
            )
        rows = [
            {
                "fetch_id": i - 3,
                "url": url,
                "fetched_at": self._instant(),
                "http_status": None,
                "article": article,
            }
            for i, (url, article) in enumerate(
                self._random.sample(fetches, len(fetches))
            )
        ]
        rows += [
            row | {"fetch_id": 100 + row["fetch_id"], "article": self._prose(330)}
            for row in rows[:20]
            if row["url"] == self._urls[0]
        ]
        return self._repeated(rows)

    def submissions(self):
        delays = [
            timedelta(seconds=seconds)
            for seconds in (0, 5, 5, 900, 3599, 3600, 3600.000001, 90_000)
        ]
        rows = [
            post
            | {"landed_at": (post["created_at"] or START_TIME) + self._pick(delays)}
            for post in self._posts
        ]
        future_dated_post = {
            "post_id": "early",
            "subreddit": "news",
            "created_at": START_TIME + timedelta(days=400),
            "landed_at": START_TIME,
        }
        return self._repeated([*rows, rows[0] | future_dated_post])

    def feeds(self):
        feed_configs = [
            (["news", "worldnews", "news"], 3, ["reddit", "twitter", "imgur"]),
            ([], 5, []),
            ([None, "pets", "*"], 2, [None, "site1"]),
            ([None], 100, ["imgur"]),
            (["", "News"], 0, [""]),
        ]
        return [
            {
                "feed_id": feed_id,
                "subreddits": subreddits,
                "poll_size": poll_size,
                "blocked": blocked,
            }
            for feed_id, (subreddits, poll_size, blocked) in enumerate(feed_configs)
        ]

    def feed_polls(self):
        rows = []
        for feed_id, n_polls in ((0, 60), (1, 20), (2, 20), (4, 3), (77, 15)):
            poll_seq = -5000
            for i in range(n_polls):
                poll_seq += self._pick([1, 1, 1, 2, 3000, 20_000])
                sampled_posts = self._random.choices(
                    [*self._posts[i : i + 5], None, {"url": self._urls[0]}], k=i % 7
                )
                polled_at = START_TIME + timedelta(
                    minutes=5 * i, seconds=self._pick([0, 60, 60.000001, 119])
                )
                landed_at = START_TIME + timedelta(
                    minutes=5 * (i + self._pick([0, 0, 0, 0, 1, 2, 25]))
                )
                posts = None if self._random.random() < 0.1 else sampled_posts
                rows.append(
                    {
                        "feed_id": feed_id,
                        "poll_seq": poll_seq,
                        "polled_at": polled_at,
                        "landed_at": landed_at,
                        "posts": posts,
                    }
                )
        return self._repeated(rows)

    def poll_payloads(self):
        payloads = [
            json.dumps(BASE_POLL | {"poll_seq": i} | overrides)
            for i, overrides in enumerate(EDGE_CASE_POLLS)
        ]
        payloads += [
            *EDGE_CASE_PAYLOADS,
            payloads[0],
            payloads[0],
            json.dumps(BASE_POLL | {"poll_seq": len(EDGE_CASE_POLLS) - 1}),
        ]
        return [
            {"payload_id": i, "landed_at": START_TIME, "payload": payload}
            for i, payload in enumerate(payloads)
        ]


def write_table(folder, name, rows):
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")


def write_edge_case_tables(folder, seed=1):
    tables = EdgeCaseTables(seed)
    # All tables share one RNG, so generate newer tables last to keep the existing data unchanged.
    for name in sorted(TABLE_SCHEMAS, key="doc_texts".__eq__):
        write_table(folder, name, getattr(tables, name)())
