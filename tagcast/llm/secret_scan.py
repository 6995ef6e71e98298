"""Secret scan: all rules compiled into one automaton that reads each byte once.

The automaton tells where matches end. A small backward automaton per rule
then finds where each match begins, and the rule's length limit decides.
What follows a match and belongs to it, such as the body of a key, is read on
from there.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagcast.llm.automaton import Automaton


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``least`` bounds the length of ``pattern``'s last group, or of the whole match.

    ``rest`` is what a match goes on with; it never holds another match.
    """

    kind: str
    pattern: str
    least: int = 0
    ignore_case: bool = False
    rest: str = ""


# A key up to its END line, also when quoted, escaped, indented or marked as a change. Without that line, the key
# goes as far as its lines of base64 do, the last of which may be short.
_GAP = r"""(?:\\+[nrt]|-(?!----)|[^A-Za-z0-9+/=\-])"""
_KEY_BODY = rf"""(?:[A-Za-z0-9+/=\s\\"',:;&<>\#|*]|-(?!----))*+-?-----END\x20[A-Z\x20]*PRIVATE\x20KEY-----
    |(?:\s*+[A-Z][A-Za-z]*-[A-Za-z]+:(?:[^\r\n\\-]|-(?!----))*+)*+
    (?:{_GAP}{{0,32}}+[A-Za-z0-9+/]{{16,}}+=*+)++
    (?:{_GAP}{{1,32}}+[A-Za-z0-9+/]{{1,15}}+(?:=++|(?=["',\x20\t]*+(?:[\r\n]|\\+[nr]|\Z))))?+"""

# Matches are leftmost and do not overlap within a kind. A pattern ends with a
# run of characters or has a fixed length, so that every match has one end.
# Lengths are better checked by ``least`` than counted by the automaton, which
# needs states for each count; eight hex digits keep out most words.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{8,}", 24),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=_KEY_BODY),
)
SPANS = "array<struct<kind:string,start:long,end:long>>"
_SPAN_LISTS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


class Scanner:
    """The compiled rules."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.ends = Automaton([(rule.pattern, rule.ignore_case) for rule in rules], search=True)
        self.starts = [Automaton([(rule.pattern, rule.ignore_case)], search=False, reverse=True) for rule in rules]
        self.exact = [re.compile(rule.pattern.encode(), re.IGNORECASE if rule.ignore_case else 0) for rule in rules]
        self.rests = [re.compile(rule.rest.encode(), re.VERBOSE) if rule.rest else None for rule in rules]

    def spans(self, data: bytes) -> list[dict]:
        """Spans by start, then in the order of the rules; offsets count code points, ends are exclusive."""
        if not self.ends.touches(data):
            return []
        floors, found = [0] * len(self.rules), []
        for end, number in self.ends.last_ends(data):
            start = self.starts[number].farthest(data, end, floors[number])
            if start is None:
                continue
            match = self.exact[number].fullmatch(data, start, end)
            if self.rests[number] and (rest := self.rests[number].match(data, end)):
                end = rest.end()
            floors[number] = end
            if len(match[match.lastindex or 0]) >= self.rules[number].least:
                found.append((start, number, end))
        found.sort()
        ascii_only = data.isascii()
        place = (lambda at: at) if ascii_only else (lambda at: len(data[:at].decode()))
        return [{"kind": self.rules[number].kind, "start": place(start), "end": place(end)}
                for start, number, end in found]


@lru_cache(maxsize=4)
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets of a text as an array of (kind, start, end); empty for null and empty texts."""

    @F.arrow_udf(SPANS)
    def scan(values: pa.Array) -> pa.Array:
        scanner = _scanner(rules)
        return pa.array([scanner.spans(value.as_buffer().to_pybytes()) if value.is_valid else [] for value in values],
                        _SPAN_LISTS)

    return scan(text.cast("binary"))


def redact_secrets(documents: DataFrame, text: str = "text", mask: str = "*") -> DataFrame:
    """Replace every character of every secret by ``mask``; rows, columns and text lengths stay."""
    spans = secret_spans(F.col(text))

    @F.arrow_udf("string")
    def masked(values: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for value, spans_ in zip(values.to_pylist(), found.to_pylist()):
            for span in spans_ or ():
                value = value[: span["start"]] + mask * (span["end"] - span["start"]) + value[span["end"]:]
            out.append(value)
        return pa.array(out, pa.string())

    return documents.withColumn(text, masked(F.col(text), spans))
