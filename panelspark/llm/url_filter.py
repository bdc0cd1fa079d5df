"""URL filtering that evaluates all allow and block rules in a single bit-parallel automaton."""

from __future__ import annotations

import posixpath
import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, concat, lit

from panelspark.llm.corpus import nest_row, unnest_row
from panelspark.llm.wildcards import WildcardAutomaton, escape
from panelspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

ALLOW, BLOCK = "allow", "block"
# URLs are matched as ".host#path". The leading dot lets a subdomain glob match the bare host too.
# Neither part can contain "#", and wildcards never match it.
_HOST_PATH_SEPARATOR = "#"
_URL_PARTS_PATTERN = "'://([^/?#]*)([^?#]*)'"
_PORT_PATTERN = re.compile(r":[0-9]*\Z")


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs matching both globs. Hosts are matched in lowercase with a leading dot."""

    name: str
    verdict: str
    host: str = "*"
    path: str = "*"


def build_site_rules(verdicts: Mapping[str, str]) -> list[UrlRule]:
    """Rules, longest first, from prefixes like ``example.com/en/``, which cover subdomains too."""
    rules = []
    for prefix in sorted(verdicts, key=len, reverse=True):
        host, slash, path = prefix.partition("/")
        globs = f"*.{escape(host.lower())}", f"{escape(slash + path)}*"
        rules.append(UrlRule(prefix, verdicts[prefix], *globs))
    return rules


def _build_host_rules(
    name: str, anywhere: str = "", as_word: str = ""
) -> list[UrlRule]:
    """Build rules that block hosts by substring, or by whole word delimited by dots or hyphens."""
    words = [f"{a}{word}{b}" for word in as_word.split() for a in ".-" for b in ".-"]
    return [
        UrlRule(name, BLOCK, host=f"*{part}*") for part in [*anywhere.split(), *words]
    ]


def _build_path_rules(name: str, globs: str) -> list[UrlRule]:
    return [UrlRule(name, BLOCK, path=glob) for glob in globs.split()]


# Host and path patterns that indicate content unsuitable for training.
BLOCK_LIST = (
    *_build_host_rules("adult", anywhere="porn hentai", as_word="adult escort sex xxx"),
    *_build_host_rules(
        "gambling", anywhere="casino jackpot", as_word="bet bets betting poker slots"
    ),
    *_build_host_rules("drugs", anywhere="viagra", as_word="cialis pills"),
    *_build_host_rules(
        "advertising", anywhere="adserver", as_word="ads clicks tracker"
    ),
    *_build_host_rules(
        "spam", anywhere="linkfarm", as_word="malware phishing spam warez"
    ),
    *_build_path_rules(
        "account", "*/cart */checkout */login */login/* */signup */wp-admin/*"
    ),
    *_build_path_rules(
        "not_text", "*.css *.exe *.gif *.jpg *.js *.mp3 *.mp4 *.png *.zip"
    ),
)


def _canonicalise_url(url: str) -> str:
    """Normalise a ".host#path" string so that equivalent URLs have the same representation."""
    host, _, path = url.partition(_HOST_PATH_SEPARATOR)
    if host == "." and not path:
        return url
    host = _PORT_PATTERN.sub("", host.rpartition("@")[2])
    host, path = (
        unquote(part).lower().replace(_HOST_PATH_SEPARATOR, "%23")
        for part in (host, path)
    )
    trailing_slash = "/" if path.endswith(("/", "/.", "/..")) else ""
    path = posixpath.normpath("/" + path.lstrip("/")).rstrip("/") + trailing_slash
    return f".{host.strip('.')}{_HOST_PATH_SEPARATOR}{path or '/'}"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = BLOCK_LIST,
    default_verdict: str = ALLOW,
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the first matching ``rule``, and its ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``as_written`` is true if a rule matches that host and path. Otherwise matching is retried on
    the canonical URL: percent-decoded, lowercased, and stripped of user info, port, trailing dot,
    repeated slashes and dot segments. If there is still no match, ``rule`` is null and the verdict
    is ``default_verdict``. Matching is linear in URL length, regardless of the number of wildcards.

    No shuffle is needed: rows are classified independently, duplicates are kept, and empty input
    gives empty output. Other columns pass through, nulls included, unless an output column of the
    same name replaces them.
    """
    automaton = WildcardAutomaton(
        [rule.host + _HOST_PATH_SEPARATOR + rule.path for rule in rules],
        _HOST_PATH_SEPARATOR,
    )
    outcomes = pa.array(
        [(None, default_verdict), *((rule.name, rule.verdict) for rule in rules)],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )

    @arrow_udf("rule string, verdict string, as_written boolean")
    def match_rules(urls: pa.Array) -> pa.Array:
        raw_urls = urls.to_pylist()
        matches = automaton.first_match(raw_urls)
        is_raw_match = matches >= 0
        if len(unmatched := np.flatnonzero(~is_raw_match)):
            matches[unmatched] = automaton.first_match(
                [_canonicalise_url(raw_urls[i]) for i in unmatched]
            )
        fields = *outcomes.take(matches + 1).flatten(), is_raw_match
        return pa.StructArray.from_arrays(fields, ["rule", "verdict", "as_written"])

    host, path = (
        f"regexp_extract(coalesce(url, ''), {_URL_PARTS_PATTERN}, {group})"
        for group in (1, 2)
    )
    lower_host = (
        f"translate({host}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    classified = nest_row(pages, host=lower_host, path=path).withColumn(
        "outcome",
        match_rules(concat(lit("."), "host", lit(_HOST_PATH_SEPARATOR), "path")),
    )
    result_columns = {
        name: f"outcome.{name}" for name in ("rule", "verdict", "as_written")
    }
    return unnest_row(classified, host="host", path="path", **result_columns)
