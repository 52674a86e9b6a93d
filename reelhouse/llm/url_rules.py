"""Which web pages to take, by rules on hosts and paths.

The rules form a trie over host labels, last label first, and then over path
segments.  One walk along a url's labels and segments finds all rules that fit
it, however many there are.  The longest decides, whether it allows or blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rules that a trie sent to every task holds at most; longer lists are applied part by part.
RULES_AT_ONCE = 200_000


class Rule(NamedTuple):
    """``verdict`` is "allow" or "block"; ``path`` begins with a slash."""

    verdict: str
    host: str
    path: str = "/"


class _Node:
    """The rules and next steps after some labels, or after some labels and segments."""

    __slots__ = ("labels", "segments", "rules")

    def __init__(self) -> None:
        self.labels: dict[str, _Node] = {}
        self.segments: dict[str, _Node] = {}
        #: By how the next path segment begins.
        self.rules: dict[str, Rule] = {}


def _rank(rule: Rule) -> tuple[int, int, bool]:
    """The greatest counts: the longest, then the one with the longer host, then a blocking one."""
    return len(rule.host) + len(rule.path), len(rule.host), rule.verdict == "block"


def build_trie(rules: Iterable[Rule]) -> _Node:
    root = _Node()
    for verdict, host, path in rules:
        rule = Rule(verdict, host.lower(), path)
        node = root
        for label in reversed(rule.host.split(".")):
            node = node.labels.setdefault(label, _Node())
        *whole, begun = path.split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, _Node())
        node.rules[begun] = max(rule, node.rules.get(begun, rule), key=_rank)
    return root


def fitting_rules(trie: _Node, host: str, path: str) -> Iterator[Rule]:
    """All rules whose host is ``host`` or a parent of it and whose path begins ``path``."""
    segments = path.split("/")
    domain: _Node | None = trie
    for label in reversed(host.split(".")):
        domain = domain.labels.get(label)
        if domain is None:
            return
        node: _Node | None = domain
        for segment in segments:
            for begun in node.rules:
                if segment.startswith(begun):
                    yield node.rules[begun]
            node = node.segments.get(segment)
            if node is None:
                break


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host in lower case (A-Z) and the path of a url column; both empty for NULL and without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge(pages: DataFrame, rules: Iterable[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` (host and path of the longest that fits, or NULL) and ``verdict``.

    Pages that no rule fits get the ``default`` verdict.  Columns of these
    names are replaced.  Every page stays, repeats included.
    """
    names = ("host", "path", "rule", "verdict")
    host, path = host_and_path(url)
    kept = [name for name in pages.columns if name.lower() not in names]
    judged = pages.select(*kept, host.alias("host"), path.alias("path"), F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    rest = iter(rules)
    while part := list(islice(rest, RULES_AT_ONCE)):
        judged = _apply(judged, build_trie(part))
    return judged


def _apply(judged: DataFrame, trie: _Node) -> DataFrame:
    """Replaces the rule and verdict of each page for which the trie has a better rule."""
    shared = judged.sparkSession.sparkContext.broadcast(trie)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rules, verdicts = [], []
            for host, path, known, verdict in zip(*(column.to_pylist() for column in batch.columns[-4:]), strict=True):
                fitting = list(fitting_rules(shared.value, host, path))
                if known is not None:
                    fitting.append(Rule(verdict, *_split(known)))
                best = max(fitting, key=_rank, default=None)
                rules.append(best and best.host + best.path)
                verdicts.append(best.verdict if best else verdict)
            decided = [pa.array(rules, pa.string()), pa.array(verdicts, pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *decided], names=batch.schema.names)

    return judged.mapInArrow(run, T.StructType([T.StructField(field.name, field.dataType) for field in judged.schema]))


def _split(rule: str) -> tuple[str, str]:
    host, slash, path = rule.partition("/")
    return host, slash + path
