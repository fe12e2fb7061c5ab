"""Finding personal data: fixed patterns, extended by a semi-Markov random field.

E-mail addresses, IP addresses, card and phone numbers in their usual form are
found by patterns and always kept. People also write them in other ways: "ann
at example dot org", a phone number without its plus, a card number in dotted
groups. A semi-Markov conditional random field finds those. It scores whole
segments of up to ``LONGEST`` words, with features of the complete span, and
dynamic programming picks the best cut of a stretch of text into segments and
plain words, boundaries and kinds together. Only spans that read like data of
some kind compete as segments.

The field is trained here, on stretches that the patterns have labelled and on
the same stretches with the data rewritten in such other ways.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.session import ship_package

KINDS = ("email", "ip", "card", "phone")
# The longest segments that the field considers, in words and in characters.
LONGEST, MOST_CHARS = 8, 400
# Stretches of text that train the field, at most.
TRAINING_STRETCHES = 1000
# Documents that these stretches are chosen from, about.
TRAINING_DOCS = 300_000
ROUNDS = 8
# How far one example moves the weights at first; later rounds move them less.
STEP = 0.3
TRUST = 3.0
# What each further word of a segment adds to its score.
PER_WORD = 0.5

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_CUE = re.compile(r"[0-9@]+")
_BRACKETED = re.compile(r"[\[({]\s*(?:at|dot|\.)\s*[\])}]", re.IGNORECASE)
_SPELLED = re.compile(r"\sdot\s", re.IGNORECASE)
_WORD = re.compile(r"\S+")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_SPELLED_AT = re.compile(r"\s*[\[({]\s*at\s*[\])}]\s*|\s+at\s+", re.IGNORECASE)
_SPELLED_DOT = re.compile(r"\s*[\[({]\s*(?:dot|\.)\s*[\])}]\s*|\s+dot\s+", re.IGNORECASE)
_NUMBER = re.compile(r"\+?[0-9 ().\-/]+")
# Numbers that look like data but aren't; training puts them where data stood.
_OTHER_NUMBERS = ("2024-01-15", "15.01.2024 10:30", "2019-2024", "978-3-16-148410-0", "1.000.000,00",
                  "3.14159265", "20240115103000", "10:30:15", "1200 300 45", "v2.0.13.4b")


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(v if i % 2 == 0 else v * 2 - 9 * (v > 4) for i, v in enumerate(values)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Data in its usual form, by kind and start; the leftmost matches of each kind."""
    found: list[Span] = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", domain.end() if domain else at + 1)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
               for p in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m.group())
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
            found.append(("phone", *m.span()))
    return found


def spelled_signs(text: str) -> list[tuple[int, int]]:
    """At signs and dots in brackets, and dots written as a word."""
    found = [m.span() for m in _BRACKETED.finditer(text)]
    if "dot" in text or "DOT" in text or "Dot" in text:
        found += [m.span() for m in _SPELLED.finditer(text)]
    return found


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of a text that may hold data: words around digits, ``@``, a spelled-out dot or
    an at sign or dot in brackets.
    """
    reach = 8 * LONGEST
    start = end = -1
    cues = [m.span() for m in _CUE.finditer(text)]
    if spelled := spelled_signs(text):
        cues = sorted(cues + spelled)
    for first, last in cues:
        if end < 0 or first - reach > end:
            if end >= 0:
                yield start, end
            # No word is cut.
            earliest, start = max(end, 0), max(0, first - reach)
            while start > earliest and not text[start - 1].isspace():
                start -= 1
        if last + reach > end:
            end = min(len(text), last + reach)
            while end < len(text) and not text[end].isspace():
                end += 1
    if end >= 0:
        yield start, end


def words_of(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Spans of the words in a stretch, without the punctuation around them."""
    words = []
    for m in _WORD.finditer(text, start, end):
        core = m.group().rstrip(".,;:!?\"'")
        if core:
            words.append((m.end() - len(m.group()), m.start() + len(core)))
    return words


@lru_cache(maxsize=100_000)
def reads_as(span: str) -> str:
    """The kind that a span would be if its at signs, dots and gaps were written as usual."""
    if not _CUE.search(span) and not spelled_signs(span):
        return "-"
    usual = _SPELLED_AT.sub("@", _SPELLED_DOT.sub(".", span))
    if _EMAIL.fullmatch(usual):
        return "email"
    digits = _NOT_DIGIT.sub("", usual)
    if _IP.fullmatch(usual) and all(len(p) < 4 and int(p) < 256 for p in usual.split(".")):
        return "ip"
    if not _NUMBER.fullmatch(usual):
        return "-"
    if 16 <= len(digits) <= 19:
        return "card" if passes_luhn(digits) else "long number"
    return "phone" if 8 <= len(digits) <= 15 else "-"


@lru_cache(maxsize=100_000)
def features(span: str) -> tuple[str, ...]:
    """What a whole span looks like."""
    digits = _NOT_DIGIT.sub("", span)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", lambda m: str(min(len(m.group()), 5)), span))
    kind = reads_as(span)
    return (f"reads={kind}", f"digits={len(digits)}",
            f"shape={shape}", f"{kind},{_NOT_DIGIT.sub(' ', span).strip().count(' ')}",
            f"first={span[0] if not span[0].isalnum() else '-'},{kind}")


def segments(text: str, words: list[tuple[int, int]]) -> Iterator[tuple[int, int, str]]:
    """Runs of words that read like data: first word, end word (excluded) and the span."""
    for end in range(1, len(words) + 1):
        for start in range(end - 1, max(0, end - LONGEST) - 1, -1):
            span = text[words[start][0]:words[end - 1][1]]
            if len(span) > MOST_CHARS:
                break
            if reads_as(span) != "-":
                yield start, end, span


class SegmentField:
    """A semi-Markov random field over words; plain words score zero."""

    def __init__(self, weights: dict[str, dict[str, float]] | None = None) -> None:
        # Training starts from trust in what a span reads like.
        self.weights = weights or {k: defaultdict(float, {f"reads={k}": TRUST}) for k in KINDS}

    def score(self, kind: str, seen: Iterable[str], n_words: int) -> float:
        weight = self.weights[kind]
        return n_words * PER_WORD + sum(weight.get(f, 0.0) for f in seen)

    def best(self, text: str, words: list[tuple[int, int]]) -> list[Span]:
        """The best segments, by dynamic programming over their ends."""
        ending = defaultdict(list)
        for start, end, span in segments(text, words):
            ending[end].append((start, features(span)))
        score, back = [0.0], [(0, "")]
        for end in range(1, len(words) + 1):
            top, choice = score[end - 1], (end - 1, "")
            for start, seen in ending.get(end, ()):
                for kind in KINDS:
                    value = score[start] + self.score(kind, seen, end - start)
                    if value > top:
                        top, choice = value, (start, kind)
            score.append(top)
            back.append(choice)
        found, end = [], len(words)
        while end:
            start, kind = back[end]
            if kind:
                found.append((kind, words[start][0], words[end - 1][1]))
            end = start
        return found[::-1]


def rewritten(kind: str, value: str) -> list[str]:
    """Other ways to write a piece of data."""
    digits = _NOT_DIGIT.sub("", value)
    if kind == "email":
        name, host = value.split("@")
        hosts = {host, ".".join(host.split(".")[-2:])}
        return [name + a + h.replace(".", d) for h in sorted(hosts) for a, d in
                ((" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", "."))]
    if kind == "ip":
        return [value.replace(".", "[.]"), value.replace(".", "(.)")]
    if kind == "card":
        return [s.join(digits[i:i + 4] for i in range(0, len(digits), 4)) for s in ("  ", ".", "/")]
    return [value.lstrip("+"), "00" + value.lstrip("+"), value.replace("+", "+ ")]


def _replaced(text: str, spans: list[Span], start: int, end: int, new: str,
              kind: str = "") -> tuple[str, list[Span]]:
    """A stretch with one part rewritten, and its spans; no ``kind``: that part is no data."""
    moved = len(new) - (end - start)
    others = [(k, a + moved * (a >= end), b + moved * (a >= end)) for k, a, b in spans
              if b <= start or a >= end]
    return (text[:start] + new + text[end:],
            others + ([(kind, start, start + len(new))] if kind else []))


def _added(a: float, b: float) -> float:
    """Logarithm of the sum of two numbers given by their logarithms."""
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def _learn(field: SegmentField, n_words: int, parts: list[tuple], step: float) -> None:
    """Move the weights towards an example's segments and away from what the field expects.

    ``parts`` are all possible segments: start, end, features and the kind that is right, if any. Sums over all
    ways to cut the text, from its start and from its end, give each segment's probability.
    """
    scored = [(a, b, kind, seen, float(kind == right), field.score(kind, seen, b - a))
              for a, b, seen, right in parts for kind in KINDS]
    ahead, behind = [0.0] * (n_words + 1), [0.0] * (n_words + 1)
    starting, ending = defaultdict(list), defaultdict(list)
    for a, b, *_, value in scored:
        starting[a].append((b, value))
        ending[b].append((a, value))
    for b in range(1, n_words + 1):
        ahead[b] = ahead[b - 1]
        for a, value in ending.get(b, ()):
            ahead[b] = _added(ahead[b], ahead[a] + value)
    for a in range(n_words - 1, -1, -1):
        behind[a] = behind[a + 1]
        for b, value in starting.get(a, ()):
            behind[a] = _added(behind[a], behind[b] + value)
    for a, b, kind, seen, right, value in scored:
        wrong = right - math.exp(ahead[a] + value + behind[b] - ahead[-1])
        if abs(wrong) > 1e-3:
            for f in seen:
                field.weights[kind][f] += step * wrong


def train(examples: Iterable[tuple[str, list[Span]]]) -> dict[str, dict[str, float]]:
    """Weights that make the known spans of stretches most likely, by gradient steps."""
    cases = []
    for i, (text, spans) in enumerate(examples):
        cases.append((text, spans))
        for kind, start, end in spans:
            forms = rewritten(kind, text[start:end])
            new, other = forms[i % len(forms)], _OTHER_NUMBERS[i % len(_OTHER_NUMBERS)]
            cases.append(_replaced(text, spans, start, end, new, kind))
            cases.append(_replaced(text, spans, start, end, other))
    known = []
    for text, spans in cases:
        words, right = words_of(text, 0, len(text)), {(a, b): kind for kind, a, b in spans}
        known.append((len(words), [(a, b, features(span), right.get((words[a][0], words[b - 1][1])))
                                   for a, b, span in segments(text, words)]))
    field = SegmentField()
    for turn in range(ROUNDS):
        for n_words, parts in known:
            _learn(field, n_words, parts, STEP / (1 + turn))
    return {kind: dict(weights) for kind, weights in field.weights.items()}


def _sample(docs: DataFrame, text: str) -> list[str]:
    """The training stretches, chosen by their hashes, so reruns agree.

    Stretches with spelled-out signs are left out: the patterns don't see the data
    in them, so the field would learn that it is none.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = {t[a:b] for t in (x.as_py() or "" for x in batch[0]) for a, b in stretches(t)
                     if b - a <= 40 * LONGEST and not spelled_signs(t[a:b])}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(parts), pa.string())], ["part"])

    one_in = max(1, docs.count() // TRAINING_DOCS)
    parts = (docs.where(F.pmod(F.xxhash64(text), F.lit(one_in)) == 0)
             .select(F.col(text).cast("string")).mapInArrow(cut, "part string"))
    chosen = parts.orderBy(F.xxhash64("part"), "part").limit(TRAINING_STRETCHES)
    return [r["part"] for r in chosen.collect()]


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """All personal data of every document.

    Returns, for each row of ``docs``, the id column, ``usual`` (the spans in
    their usual form) and ``spans`` (those and what the field adds), both
    arrays of (kind, start, end) by kind and start. Positions count characters
    from zero, the end excluded. The field never changes or covers a span of
    the usual form.

    NULL and empty texts hold nothing. NULL and repeated ids are kept, other
    columns ignored.
    """
    ship_package(docs.sparkSession)
    weights = train((part, pattern_spans(part)) for part in _sample(docs, text))
    found_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                     ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = SegmentField(weights)
        for batch in batches:
            usual, spans = [], []
            for value in batch[1]:
                content = value.as_py() or ""
                known = pattern_spans(content)
                more = [s for a, b in stretches(content)
                        for s in field.best(content, words_of(content, a, b))
                        if not any(s[1] < end and start < s[2] for _, start, end in known)]
                usual.append(known)
                spans.append(sorted({*known, *more}, key=lambda s: (KINDS.index(s[0]), s[1])))
            yield pa.RecordBatch.from_arrays(
                [batch[0], *(pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row]
                                       for row in rows], found_type) for rows in (usual, spans))],
                ["id", "usual", "spans"])

    column = "array<struct<kind: string, start: int, end: int>>"
    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text).cast("string")).mapInArrow(
        find, f"id {id_type}, usual {column}, spans {column}").withColumnRenamed("id", id_column)
