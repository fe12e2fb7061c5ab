"""Quality rules: how well public tokenizer vocabularies fit a text.

A vocabulary spells ordinary text of its languages with few, long and varied
tokens. Junk takes many short ones, falls back to single bytes, or repeats a few
tokens. What is usual differs between languages, so the limits are taken from
all texts of a language, or of a script where a language has few.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import chain, count
from operator import and_

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobloom.session import ship_package, stored

VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
MEASURES = ("chars_per_token", "byte_share", "entropy")
# The pattern that splits texts for the byte-level vocabularies.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# A text has to have this many words; at most this share of them may lie in repeated windows.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
# A language or script needs this many different texts to have limits.
LEAST_TEXTS = 100
# Limits lie this many spreads outside the middle half of the texts.
MARGIN = 3.0
# A spread is at least this: a share of the median for characters, absolute for the others.
LEAST_SPREAD = {"chars_per_token": 0.02, "byte_share": 0.01, "entropy": 0.02}
# Texts with fewer words scatter more: their margin grows with the root of the missing length.
STEADY_WORDS = 200
# Characters measured together; their words are looked up once.
CHUNK = 1 << 23

# Where the letters of each script or family of scripts begin.
SCRIPTS = [("latin", 0x41), ("greek", 0x370), ("cyrillic", 0x400), ("armenian", 0x530),
           ("hebrew", 0x590), ("arabic", 0x600), ("indic", 0x900), ("south-east asian", 0xE00),
           ("georgian", 0x10A0), ("hangul", 0x1100), ("other", 0x1200), ("latin", 0x1E00),
           ("greek", 0x1F00), ("other", 0x2000), ("han and kana", 0x2E80), ("other", 0xA000),
           ("hangul", 0xAC00), ("other", 0xD7B0), ("han and kana", 0x20000)]

# Gives the tokens of words, all in a row, and how many each word has; and which tokens are
# parts of characters.
Vocabulary = tuple[Callable[[list[str]], tuple[np.ndarray, np.ndarray]], np.ndarray]


def _in_a_row(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.int64, sizes.sum()), sizes


def load_vocabulary(name: str, data: bytes) -> Vocabulary:
    """A vocabulary from the contents of its file.

    ``name`` ends in ``.model`` for a SentencePiece model or in ``.tiktoken`` for byte-level ranks.
    """
    if name.endswith(".model"):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=data)
        parts = [pieces.is_byte(i) or pieces.is_unknown(i) for i in range(len(pieces))]
        return lambda words: _in_a_row(pieces.encode(words, num_threads=1)), np.array(parts)
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
    encoding = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    parts, first = np.zeros((2, max(ranks.values()) + 1), bool)
    for token, rank in ranks.items():
        parts[rank] = "\ufffd" in token.decode("utf-8", "replace")
        first[rank] = token.startswith(b" ")

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # One call for all words is much faster. Every word starts with its space.
        tokens = np.array(encoding.encode_ordinary("".join(f" {w}" for w in words)), np.int64)
        starts = np.flatnonzero(first[tokens])
        if len(starts) == len(words):
            return tokens, np.diff(starts, append=len(tokens))
        # Unusual white space inside words can hide a start.
        return _in_a_row([encoding.encode_ordinary(f" {w}") for w in words])

    return encode, parts


def repeated_words(codes: np.ndarray) -> int:
    """Words inside windows of three that occur twice or more in a text, given as numbers."""
    if len(codes) < 4:
        return 0
    size = int(codes.max()) + 1
    pairs = np.unique(codes[:-1] * size + codes[1:], return_inverse=True)[1]
    windows, times = np.unique(pairs[:-1] * size + codes[2:], return_inverse=True,
                               return_counts=True)[1:]
    again = np.flatnonzero(times[windows] > 1)
    inside = np.zeros(len(codes), bool)
    for step in range(3):
        inside[again + step] = True
    return int(inside.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\v\f")]
    return len(lines) - len(set(lines))


def token_measures(tokens: np.ndarray, parts: np.ndarray, chars: int) -> tuple[float, float, float]:
    """Characters per token, share of tokens that are parts of characters, and token entropy.

    The entropy is a share of the most that this number of tokens could have.
    """
    times = np.unique(tokens, return_counts=True)[1] / len(tokens)
    most = np.log2(min(len(tokens), len(parts))) or 1.0
    return (chars / len(tokens), float(parts[tokens].mean()),
            float(-(times * np.log2(times)).sum() / most))


def script_of(text: str) -> str:
    """The script that most letters of a text belong to; empty without letters."""
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    letters = letters[letters >= SCRIPTS[0][1]]
    if not len(letters):
        return ""
    if letters.max() < SCRIPTS[1][1]:
        return SCRIPTS[0][0]
    found = np.searchsorted([start for _, start in SCRIPTS], letters, "right") - 1
    times: dict[str, int] = defaultdict(int)
    for (name, _), n in zip(SCRIPTS, np.bincount(found)):
        times[name] += int(n)
    return max(times, key=lambda name: (times[name], name))


def measure_texts(texts: Sequence[str], vocabularies: Sequence[Vocabulary]) -> Iterator[tuple]:
    """Per text: script, counts and, for each vocabulary, its three measures (None without words)."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    split = [text.encode().split() for text in texts]
    coded = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in split]
    distinct = [word.decode() for word in numbers]
    tables = []
    for encode, parts in vocabularies:
        flat, sizes = encode(distinct)
        tables.append((flat, sizes, np.cumsum(sizes) - sizes, parts))
    for text, codes in zip(texts, coded):
        chars = len(text) - sum(map(text.count, " \t\n\r\v\f"))
        measures: list[float | None] = []
        for flat, sizes, starts, parts in tables:
            own = sizes[codes]
            if not own.sum():
                measures += [None] * len(MEASURES)
                continue
            # Every word's tokens lie side by side in ``flat``.
            place = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
            measures += token_measures(flat[np.repeat(starts[codes], own) + place], parts, chars)
        yield (script_of(text), len(codes), chars, sum(map(text.count, "#*$%&|<>")),
               repeated_lines(text), repeated_words(codes), *measures)


def _chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts with about ``CHUNK`` characters, or one longer text."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK:
            yield first, i
            first, size = i, 0
        size += len(text)
    yield first, len(texts)


def _limits(measured: DataFrame, columns: list[str]) -> DataFrame:
    """Middle half and margin of every measure, by language and by script."""
    groups = F.explode(F.array(F.struct(F.lit("language").alias("kind"), F.col("language").alias("name")),
                               F.struct(F.lit("script").alias("kind"), F.col("script").alias("name"))))
    # Copies of a text have equal measures and count once.
    texts = measured.where(~F.col("base_failed")).select(groups.alias("group"), *columns).distinct()
    found = (texts.where("group.name IS NOT NULL").groupBy("group")
             .agg(F.count("*").alias("n"), *[F.percentile_approx(c, [0.25, 0.5, 0.75], 10000).alias(c)
                                             for c in columns]).where(F.col("n") >= LEAST_TEXTS))
    limits = []
    for c in columns:
        measure = next(m for m in MEASURES if c.startswith(m))
        least = F.lit(LEAST_SPREAD[measure])
        if measure == "chars_per_token":
            least = least * F.col(c)[1]
        limits.append(F.struct(F.col(c)[0].alias("low"), F.col(c)[2].alias("high"), (
            MARGIN * F.greatest(F.col(c)[2] - F.col(c)[0], least)).alias("margin")).alias(c))
    return stored(found.select("group.kind", "group.name", F.struct(*limits).alias("limits")), "limits")


def rate_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                   language: str = "lang", folder: str | None = None,
                   vocabularies: Sequence[str] = VOCABULARIES) -> DataFrame:
    """Measure every text and tell which ones to keep.

    ``folder`` holds the vocabulary files; by default the environment variable
    ``TOKENIZER_DIR`` names it. Only the calling process reads them.

    Returns one row per document: its id, ``language``, ``script``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, the measures of each
    vocabulary, ``base_failed`` and ``kept``. ``base_failed`` is true for texts with fewer than 50
    words, or with over half of their words in repeated windows of three. The others are kept if
    all their measures lie within the limits of their language. Without a language, or where
    it has under ``LEAST_TEXTS`` different texts, those of the script count, and where it too has
    fewer, the text is kept. A NULL text is an empty one. Repeated rows and ids are rated row
    by row, and other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = {}
    for name in vocabularies:
        with open(os.path.join(folder, name), "rb") as file:
            files[name] = file.read()
    shared = spark.sparkContext.broadcast(files)
    columns = [f"{m}_{name.partition('.')[0]}" for name in vocabularies for m in MEASURES]
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = docs.select(F.col(id_column).alias("_id"), F.col(language).cast("string").alias("language"),
                       F.coalesce(F.col(text), F.lit("")).alias("_text"))
    schema = T.StructType([*rows.schema.fields[:2], T.StructField("script", T.StringType()),
                           *[T.StructField(c, T.LongType()) for c in counts],
                           *[T.StructField(c, T.DoubleType()) for c in columns]])
    types = [pa.string(), *[pa.int64()] * len(counts), *[pa.float64()] * len(columns)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = [load_vocabulary(name, data) for name, data in shared.value.items()]
        for batch in batches:
            texts = batch["_text"].to_pylist()
            for first, last in _chunks(texts):
                found = list(zip(*measure_texts(texts[first:last], loaded)))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [*[batch[c].slice(first, last - first) for c in ("_id", "language")],
                         *[pa.array(values, kind) for values, kind in zip(found, types)]],
                        schema.names)

    failed = (F.col("n_words") < LEAST_WORDS) | (
        F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured = stored(rows.mapInArrow(measure, schema).withColumn("base_failed", failed), "measures")
    limits = _limits(measured, columns)

    def of(kind: str, name: str) -> DataFrame:
        return limits.where(F.col("kind") == kind).select(F.col("name").alias(name),
                                                          F.col("limits").alias(f"_{name}"))

    own = F.coalesce("_language", "_script")
    widen = F.sqrt(F.greatest(F.lit(1.0), STEADY_WORDS / F.greatest("n_words", F.lit(1))))
    usual = reduce(and_, [F.col(c).between(own[c]["low"] - own[c]["margin"] * widen,
                                           own[c]["high"] + own[c]["margin"] * widen)
                          for c in columns])
    return (measured.join(of("language", "language"), "language", "left")
            .join(of("script", "script"), "script", "left")
            .select(F.col("_id").alias(id_column), "language", "script", *counts, *columns, "base_failed",
                    (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept")))
