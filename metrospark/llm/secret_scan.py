"""Find credentials in documents with one automaton for all rules."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from .automaton import Scanner, compile_all
from .words import code_points, utf8


class Rule(NamedTuple):
    """A kind of secret: the expression, and how long its match or a group of it must be.

    ``seek`` may narrow the places where the automaton lets a match start.
    """

    kind: str
    pattern: str
    least: int
    group: int = 0
    seek: str | None = None


#: Counted in columns of their own.
BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=\-]+)""",
        8,
        group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]+", 16),
    Rule("hex", "[0-9a-f]+", 32, seek="[0-9a-f]{32,}"),
)
#: Only listed among the spans: private keys, signed web tokens and service keys.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
    Rule("web_token", r"eyJ[A-Za-z0-9_\-]+\.eyJ[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+", 40),
    Rule("code_host", "gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("chat_key", r"xox[abprs]-[A-Za-z0-9\-]+", 24),
    Rule("cloud_key", r"AIza[A-Za-z0-9_\-]+", 39),
)

_SCHEMA = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


class SecretScanner:
    """Finds the spans of every rule in a text."""

    def __init__(self, rules: tuple[Rule, ...], scanner: Scanner):
        self.rules, self.scanner = rules, scanner
        self.exact = [re.compile(r.pattern.encode()) for r in rules]

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """(start, rule, end) in code points, by start, then rule."""
        free = [0] * len(self.rules)
        found = []
        for at, kinds in self.scanner.starts(text):
            for k, rule in enumerate(self.rules):
                if kinds >> k & 1 and at >= free[k] and (m := self.exact[k].match(text, at)):
                    free[k] = m.end()
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found.append((at, k, m.end()))
        flat = code_points(text, [x for a, _, b in found for x in (a, b)])
        return [(a, k, b) for (_, k, _), a, b in zip(found, flat[::2], flat[1::2], strict=True)]


def scan_secrets(docs: DataFrame, more: tuple[Rule, ...] = MORE_RULES) -> DataFrame:
    """One row per document with the secrets of its whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out.  Matches of
    one kind are the leftmost ones that don't overlap; those that are too short are
    dropped.  ``n_assign``, ``n_access`` and ``n_hex`` count the base kinds and
    ``base_sha256`` digests their spans; ``spans`` lists those of all kinds as
    ``kind:start:end``, in code points.  A missing or empty text has none: counts
    of 0, the digest of nothing, and an empty list.  Repeated rows each get a row.
    """
    rules = (*BASE_RULES, *more)
    automaton = compile_all([r.seek or r.pattern for r in rules])
    source = docs.select("doc_id", utf8("text").alias("text"))
    key = source.schema["doc_id"].dataType.simpleString()
    names = [c.split()[0] for c in _SCHEMA.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(rules, Scanner(automaton))
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = scanner.spans(text.as_py())
                named = [(k, f"{rules[k].kind}:{a}:{b}") for a, k, b in found]
                base = [(k, s) for k, s in named if k < len(BASE_RULES)]
                digest = hashlib.sha256(",".join(s for _, s in base).encode()).hexdigest()
                counts = [sum(k == i for k, _ in base) for i in range(len(BASE_RULES))]
                rows.append((*counts, digest, ",".join(s for _, s in named)))
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            types = [pa.int64()] * 3 + [pa.string()] * 2
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", *names])

    return source.mapInArrow(scan, f"doc_id {key}, {_SCHEMA}")
