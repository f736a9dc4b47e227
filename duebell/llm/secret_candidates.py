"""Find candidate secrets in text and extract the features used to classify them."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator, Set
from typing import NamedTuple

CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24
SHORTEST_WORD, LONGEST_WORD = 4, 16

# Context keywords that indicate a credential or a likely false positive, respectively
SECRET_KEYWORDS = frozenset(
    "access api apikey auth authorization bearer credential credentials key login pass passphrase "
    "passwd password private pwd secret signing token".split()
)
BENIGN_KEYWORDS = frozenset(
    "build cache checksum commit data digest etag example file fingerprint hash id image integrity "
    "md name order primary public request revision serial sha sort trace type uuid version".split()
)
# Path keywords for files that are likely or unlikely to contain real configuration, respectively
CONFIG_PATH_WORDS = frozenset(
    "config credentials deploy env prod secrets settings".split()
)
SAMPLE_PATH_WORDS = frozenset(
    "docs example examples fixtures lock readme sample test tests vendor".split()
)
# Token prefixes used by well-known issuers
ISSUER_PREFIXES = tuple("AIza AKIA eyJ ghp_ glpat- hf_ npm_ sk- sk_live_ xoxb-".split())
PEM_HEADER_PREFIX = "-----BEGIN "

# Key material must follow the BEGIN line, after at most a few header fields. The match extends to
# the END line or, for a truncated block, to the end of the key material. Newlines may be escaped.
_PRIVATE_KEY_PATTERN = (
    rf"{PEM_HEADER_PREFIX}[A-Z0-9 ]{{0,24}}PRIVATE KEY(?: BLOCK)?-----"
    r"(?s:(?!-----).){0,256}?[A-Za-z0-9+/=]{32,}+"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]{1,42}-----"
    r"|(?:(?:\s|\\[rn])++[A-Za-z0-9+/=]{16,}+)*+)"
)
_SECRET_ASSIGNMENT_PATTERN = (
    r"(?i:key|token|secret|pass(?:word|wd|phrase)?|pwd|credentials?)"
    r"[\"']?[ \t]{0,24}(?:=>|:=|[:=])[ \t]{0,24}[\"']?"
)
_TOKEN_CHAR_CLASS = "[A-Za-z0-9_+/-]"
_CANDIDATE_RE = re.compile(
    rf"({_PRIVATE_KEY_PATTERN})"
    r"|://[^\s:/@]{0,64}:([^\s/@]{4,}+)@"
    rf"|{_SECRET_ASSIGNMENT_PATTERN}([^\s\"',;]{{6,}})"
    rf"|(?<!{_TOKEN_CHAR_CLASS})(?={_TOKEN_CHAR_CLASS}*(?:[0-9]|[a-z][A-Z]))"
    rf"({_TOKEN_CHAR_CLASS}{{16,}}(?:\.{_TOKEN_CHAR_CLASS}{{16,}})*={{0,2}})"
)
# Matches every text that contains a candidate, and can be searched without backtracking
CANDIDATE_PREFILTER_PATTERN = (
    rf"{PEM_HEADER_PREFIX}|://|{_SECRET_ASSIGNMENT_PATTERN}|[0-9]|[a-z][A-Z]"
)
_LETTER_RUN_RE = re.compile(f"[a-z]{{{SHORTEST_WORD},}}")
_PLACEHOLDER_RE = re.compile(
    r"(?i)[<{(\[].*[>})\]]$|^\$[A-Z_]+$|(.)\1{4}|example|your|changeme"
)


class Finding(NamedTuple):
    """A candidate secret with its surrounding context and the path or source of its document."""

    value: str
    before: str
    after: str
    path: str


def find_candidates(text: str, path: str) -> Iterator[tuple[int, int, Finding]]:
    """Yield ``(start, end, finding)`` for each candidate secret in the text.

    Candidates are private key blocks, passwords in URLs, values assigned to credential-like names,
    and long tokens that contain digits or mixed case.
    """
    for match in _CANDIDATE_RE.finditer(text):
        start, end = match.span(match.lastindex)
        left_context = text[max(0, start - CONTEXT_BEFORE) : start]
        yield start, end, Finding(
            text[start:end], left_context, text[end : end + CONTEXT_AFTER], path
        )


def extract_features(finding: Finding, dictionary: Set[str]) -> list[float]:
    """Compute length, entropy, character class, dictionary coverage, path and context features."""
    value = finding.value
    length = max(1, len(finding.value))
    char_classes = [_classify_char(char) for char in value]
    transitions = Counter(map(frozenset, itertools.pairwise(char_classes)))
    words_before, words_after, path_words = map(_split_words, finding[1:])
    features = [
        len(value),
        -sum(n / length * math.log2(n / length) for n in Counter(value).values()),
        *(char_classes.count(char_class) / length for char_class in "aA9"),
        *(
            transitions[frozenset(pair)] / length
            for pair in itertools.combinations("aA9-", 2)
        ),
        sum(abs(ord(a) - ord(b)) <= 1 for a, b in itertools.pairwise(value)) / length,
        sum(
            _count_dictionary_chars(run, dictionary)
            for run in _LETTER_RUN_RE.findall(value.lower())
        )
        / length,
        value.startswith((*ISSUER_PREFIXES, PEM_HEADER_PREFIX)),
        len(value) <= 4 * LONGEST_WORD and _PLACEHOLDER_RE.search(value) is not None,
        not CONFIG_PATH_WORDS.isdisjoint(path_words),
        not SAMPLE_PATH_WORDS.isdisjoint(path_words),
        _keyword_proximity(words_before[::-1], SECRET_KEYWORDS)
        - _keyword_proximity(words_before[::-1], BENIGN_KEYWORDS),
        _keyword_proximity(words_before[::-1], SECRET_KEYWORDS),
        _keyword_proximity(words_after, SECRET_KEYWORDS)
        - _keyword_proximity(words_after, BENIGN_KEYWORDS),
        finding.before.rstrip(" \t\"'").endswith((":", "=", "=>")),
        finding.before.endswith(":") and finding.after.startswith("@"),
    ]
    return [float(feature) for feature in features]


def _classify_char(char: str) -> str:
    if char.isalpha():
        return "A" if char.isupper() else "a"
    return "9" if char.isdigit() else "-"


def _split_words(text: str) -> list[str]:
    """Split text into lowercase words, including identifiers such as ``apiKey`` and ``API_KEY``."""
    return [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", text)]


def _keyword_proximity(words: list[str], keywords: Set[str]) -> float:
    return next(
        (1 / distance for distance, word in enumerate(words, 1) if word in keywords),
        0.0,
    )


def _count_dictionary_chars(value: str, dictionary: Set[str]) -> int:
    """Count the characters covered by dictionary words, using greedy longest-match."""
    num_covered = pos = 0
    while pos < len(value):
        lengths = range(min(LONGEST_WORD, len(value) - pos), SHORTEST_WORD - 1, -1)
        match_length = next(
            (length for length in lengths if value[pos : pos + length] in dictionary), 0
        )
        num_covered, pos = num_covered + match_length, pos + max(match_length, 1)
    return num_covered
