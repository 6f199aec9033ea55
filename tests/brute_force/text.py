"""Brute-force reference implementations of tokenization, tagging and HTML extraction."""

import regex

WHITESPACE_PATTERN = regex.compile(r"[\p{White_Space}\ufeff]")
LETTER_PATTERN = regex.compile(r"\p{L}")
TOKEN_PATTERNS = [
    regex.compile(r"Mr\.|Mrs\.|Ms\.|Dr\.|Inc\.|Corp\."),
    regex.compile(r"(\p{L}\.){2,}"),
    regex.compile(r"[0-9]+([.,][0-9]+)+"),
    regex.compile(r"[\p{L}\p{M}0-9]+([-'][\p{L}\p{M}0-9]+)*"),
    regex.compile(r".", regex.DOTALL),
]
CLITICS = ("n't", "'s", "'re", "'ve", "'ll", "'d", "'m")
TOKEN_REPLACEMENTS = {"(": "-LRB-", ")": "-RRB-", "“": "``", "”": "''"}
SENTENCE_TERMINATORS = (".", "!", "?")


def word_count(text):
    words = text.split(" ")
    while text and words and words[-1] == "":
        words.pop()
    return len(words)


def repair_quote_spacing(text):
    text = regex.sub(r"(?<=\p{Ll})\.(?=\p{Lu})", ". ", text)
    return regex.sub(r'(?<=\p{Ll})\."(?=\p{Lu})', '. " ', text)


def tokenize(text):
    text = (text or "").replace("‘", "'").replace("’", "'")
    tokens, pos = [], 0
    while pos < len(text):
        if WHITESPACE_PATTERN.match(text, pos):
            pos += 1
            continue
        pattern_idx, token = next(
            (i, match.group())
            for i, pattern in enumerate(TOKEN_PATTERNS)
            if (match := pattern.match(text, pos))
        )
        clitic = next(
            (
                suffix
                for suffix in CLITICS
                if token.endswith(suffix) and token != suffix
            ),
            None,
        )
        if pattern_idx == 3 and clitic:
            tokens += [token.removesuffix(clitic), clitic]
        elif token == '"':
            tokens.append(
                "``"
                if pos == 0
                or text[pos - 1] == "("
                or WHITESPACE_PATTERN.match(text, pos - 1)
                else "''"
            )
        else:
            tokens.append(TOKEN_REPLACEMENTS.get(token, token))
        pos += len(token)
    return tokens


def split(text):
    sentences, seen_terminator = [], False
    for token in tokenize(text):
        if not sentences or (
            seen_terminator and token not in (*SENTENCE_TERMINATORS, "''", "-RRB-")
        ):
            sentences.append([])
            seen_terminator = False
        sentences[-1].append(token)
        seen_terminator = seen_terminator or token in SENTENCE_TERMINATORS
    return sentences


def get_tag_and_lemma(word, lexicon, lang="en"):
    term = word.lower()
    if (lang, term) in lexicon:
        return lexicon[lang, term]
    if word[0] in "0123456789":
        return "CD", term
    if not LETTER_PATTERN.match(word):
        return word, term
    if (
        lang == "en"
        and len(term) >= 4
        and term.endswith("s")
        and not term.endswith("ss")
    ):
        return "NNS", term[:-1]
    return "NN", term


def annotate(text, lexicon, lang="en"):
    sentences = []
    for words in split(text):
        tags, lemmas = zip(*(get_tag_and_lemma(word, lexicon, lang) for word in words))
        sentences.append({"words": words, "tags": list(tags), "lemmas": list(lemmas)})
    return sentences


def _parse_tag_at(html, pos):
    """Return the lowercase name and end offset of the tag at ``pos``. Closing tags keep their leading slash."""
    end = html.find(">", pos) + 1 or len(html)
    return regex.match(r"/?[^\s/>]*", html[pos + 1 : end]).group().lower(), end


def _find_tag(html, name, start):
    for match in regex.finditer("<", html, pos=start):
        tag, end = _parse_tag_at(html, match.start())
        if tag == name:
            return match.start(), end
    return len(html), len(html)


def _decode_entity(found):
    name = found.group(1)
    if name[0] != "#":
        return {
            "amp": "&",
            "lt": "<",
            "gt": ">",
            "quot": '"',
            "apos": "'",
            "nbsp": " ",
        }.get(name, found.group())
    code_point = int(name[2:], 16) if name[1] in "xX" else int(name[1:])
    return (
        chr(code_point)
        if 0 < code_point <= 0x10FFFF and not 0xD800 <= code_point <= 0xDFFF
        else found.group()
    )


def extract_article(html):
    html, cleaned_html, pos = html or "", "", 0
    while (start := html.find("<", pos)) >= 0:
        cleaned_html += html[pos:start]
        name, end = _parse_tag_at(html, start)
        if html.startswith("<!--", start):
            comment_end = html.find("-->", start + 4)
            end = comment_end + 3 if comment_end >= 0 else len(html)
        elif name in ("script", "style", "nav", "footer"):
            end = _find_tag(html, f"/{name}", end)[1]
        else:
            cleaned_html += html[start:end]
        pos = end
    cleaned_html += html[pos:]

    tokens = [
        (_parse_tag_at(token, 0)[0] if token[0] == "<" else None, token)
        for token in regex.findall(r"<[^>]*>?|[^<]+", cleaned_html)
    ]
    tag_names = [name for name, _ in tokens]
    container = next(
        (name for name in ("article", "main", "body") if name in tag_names), "none"
    )
    lines = [""]
    for name, token in (
        tokens[tag_names.index(container) + 1 :] if container != "none" else tokens
    ):
        if container != "none" and name == f"/{container}":
            break
        if name is None:
            lines[-1] += token
        elif regex.fullmatch("/?(p|div|br|li|blockquote|h[1-6])", name):
            lines.append("")
    decoded = (
        regex.sub(r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[a-z]+);", _decode_entity, line)
        for line in lines
    )
    return container, "\n".join(
        filter(
            None,
            (regex.sub(r"\p{White_Space}+", " ", line).strip(" ") for line in decoded),
        )
    )
