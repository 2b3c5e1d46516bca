"""URL filtering: apply allow and block rules first, then fall back to weighted keyword matching."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

import ahocorasick
from pyspark.sql import DataFrame

from lapledger.llm.blocks import to_utf8_bytes, with_computed_columns

ALLOW, BLOCK = "allow", "block"

# Terms for which a single match flags a URL as pornography, gambling, drug spam or piracy.
STRICT_TERMS = (
    "camgirl",
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)

# Terms that are common on such sites but also have benign uses, weighted by signal strength.
SOFT_TERMS = {
    **dict.fromkeys(
        ("adult", "erotic", "escort", "gambling", "jackpot", "nude", "sex", "spam"), 1.5
    ),
    **dict.fromkeys(
        (
            "ads",
            "bet",
            "bets",
            "betting",
            "bonus",
            "cheap",
            "crack",
            "dating",
            "free",
            "loans",
            "payday",
            "pharmacy",
            "pills",
            "poker",
            "replica",
            "slots",
            "torrent",
            "track",
            "webcam",
            "win",
        ),
        1.0,
    ),
    **dict.fromkeys(
        ("buy", "cash", "click", "farm", "girls", "hot", "prize", "x"), 0.5
    ),
}

_HOST_AND_PATH = re.compile(rb"://([^/?#]*)([^?#]*)")
_VERDICT_SCHEMA = (
    "host string, path string, rule string, strict_hits array<string>, soft_hits array<string>, "
    "soft_weight double, verdict string"
)


def with_url_verdict(
    pages: DataFrame,
    rules: Mapping[str, str] | None = None,
    strict_terms: Sequence[str] = STRICT_TERMS,
    soft_terms: Mapping[str, float] = SOFT_TERMS,
    min_soft_hits: int = 2,
    min_soft_weight: float = 2.0,
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, a ``verdict`` and the reasons for it.

    ``rules`` maps a host and path prefix, such as ``example.com/en/``, to ``allow`` or ``block``. A
    rule matches that host and its subdomains if the path starts with the prefix. The longest match
    is returned as ``rule`` and sets the verdict; ties go to the longer host.

    If no rule matches, keywords set the verdict. One Aho-Corasick pass over the percent-decoded,
    lowercased URL finds the terms with no adjacent letter, as distinct ``strict_hits`` and
    ``soft_hits``. A URL is blocked by one strict hit, or by at least ``min_soft_hits`` soft hits whose
    ``soft_weight`` reaches ``min_soft_weight``. Rules and terms are caller-supplied; there is no shuffle.

    The host follows the first ``://`` and is ASCII-lowercased. If the URL is null or has no ``://``,
    host and path are empty and no rule matches. URLs are searched in full regardless of length.
    """
    rules_by_host: dict[str, list[tuple[str, str]]] = defaultdict(list)
    for rule, verdict in (rules or {}).items():
        host, slash, path = rule.partition("/")
        if not host or verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule needs a host and {ALLOW} or {BLOCK}: {rule!r}, {verdict!r}"
            )
        rules_by_host[host.lower()].append((slash + path, verdict))
    normalized_terms = {term.lower() for term in strict_terms}, {
        t.lower(): w for t, w in soft_terms.items()
    }
    config_broadcast = pages.sparkSession.sparkContext.broadcast(
        (dict(rules_by_host), *normalized_terms)
    )

    def make_classifier():
        rules_by_host, strict_set, soft_weights = config_broadcast.value
        max_labels = max((host.count(".") + 1 for host in rules_by_host), default=0)
        automaton = ahocorasick.Automaton()
        for term in (*strict_set, *soft_weights):
            automaton.add_word(term, term)
        automaton.make_automaton()

        def classify_url(url: bytes) -> tuple:
            host, path = _parse_host_and_path(url)
            hits = _match_whole_terms(automaton, unquote(url).lower())
            strict_hits = sorted(hits & strict_set)
            soft_hits = sorted(hits - strict_set)
            weight = float(sum(soft_weights[term] for term in soft_hits))
            is_flagged = strict_hits or (
                len(soft_hits) >= min_soft_hits and weight >= min_soft_weight
            )
            rule_match = _match_longest_rule(
                rules_by_host, _get_domain_suffixes(host, max_labels), path
            )
            rule, verdict = rule_match or (None, BLOCK if is_flagged else ALLOW)
            return host, path, rule, strict_hits, soft_hits, weight, verdict

        return lambda urls: list(zip(*map(classify_url, urls.to_pylist())))

    return with_computed_columns(
        pages, to_utf8_bytes("url"), _VERDICT_SCHEMA, make_classifier
    )


def _parse_host_and_path(url: bytes) -> tuple[str, str]:
    host, path = match.groups() if (match := _HOST_AND_PATH.search(url)) else (b"", b"")
    return host.lower().decode(errors="replace"), path.decode(errors="replace")


def _match_whole_terms(automaton: ahocorasick.Automaton, url: str) -> set[str]:
    padded = f" {url} "
    return {
        term
        for end_index, term in (automaton.iter(padded) if len(automaton) else ())
        if not padded[end_index - len(term)].isalpha()
        and not padded[end_index + 1].isalpha()
    }


def _get_domain_suffixes(host: str, max_labels: int) -> list[str]:
    """Return the host and its parent domains, limited to those of at most ``max_labels`` labels, longest first."""
    labels = host.rsplit(".", max_labels)
    return [
        ".".join(labels[-count:])
        for count in range(min(len(labels), max_labels), 0, -1)
    ]


def _match_longest_rule(
    rules_by_host: Mapping[str, list[tuple[str, str]]],
    domains: Sequence[str],
    path: str,
) -> tuple[str, str] | None:
    matches = [
        (domain + path_prefix, verdict)
        for domain in domains
        for path_prefix, verdict in rules_by_host.get(domain, ())
        if path.startswith(path_prefix)
    ]
    return max(matches, key=lambda match: len(match[0]), default=None)
