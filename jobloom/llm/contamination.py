"""Finding benchmark items in documents by pigeonhole edit matching.

An item may occur with up to ``k`` character edits, a share of its length.
It is split into ``k + 1`` pieces. Edits can't touch them all, so at least
one piece occurs unchanged wherever the item does. One automaton finds all
pieces of all items in a single pass over a text; around each hit, Myers'
bit-parallel method computes the least edit distance of the whole item.

Texts and items are compared in lower case with single spaces.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.session import ship_package

ERROR_RATE = 0.08
# Bytes of items that one pass over the documents looks for.
BLOCK_BYTES = 32 << 20
FOUND = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))

# The finder of each block that this Python worker has built.
_FINDERS: dict[str, ItemFinder] = {}


def normal(text: str) -> str:
    return " ".join(text.lower().split())


def edit_distance_within(item: str, masks: dict[str, int], text: str) -> int:
    """Least edits between ``item`` and any part of ``text`` (Myers, 1999).

    ``masks`` maps each character of the item to the bits of its places.
    """
    last, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    up, down, distance = full, 0, len(item)
    least = distance
    for char in text:
        same = masks.get(char, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | (full & ~(diagonal | up)), up & diagonal
        if right_up & last:
            distance += 1
        elif right_down & last:
            distance -= 1
            least = min(least, distance)
        right_up = (right_up << 1) & full
        right_down = (right_down << 1) & full
        up = right_down | (full & ~(diagonal | right_up))
        down = right_up & diagonal
    return least


class ItemFinder:
    """Searches texts for all items of one block."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float) -> None:
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            item = normal(text)
            if not item:
                continue
            budget = int(error_rate * len(item))
            masks: dict[str, int] = {}
            for place, char in enumerate(item):
                masks[char] = masks.get(char, 0) | 1 << place
            cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(item[start:end], []).append((len(self.items), start))
            self.items.append((item_id, item, budget, masks))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def _windows(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Item, first and last character of each stretch in which it may occur."""
        reach: dict[int, list[int]] = {}
        for end, (length, places) in self.automaton.iter(text):
            for number, start in places:
                _, item, budget, _ = self.items[number]
                first = end + 1 - length - start - budget
                after = first + len(item) + 2 * budget
                known = reach.get(number)
                if known and first <= known[1]:
                    reach[number] = [min(first, known[0]), max(after, known[1])]
                    continue
                if known:
                    yield number, known[0], known[1]
                reach[number] = [first, after]
        for number, (first, after) in reach.items():
            yield number, first, after

    def find(self, text: str | None) -> list[dict]:
        """The items that occur in the text, each with its least distance."""
        text = normal(text or "")
        if not text or not self.items:
            return []
        least: dict[int, int] = {}
        for number, first, after in self._windows(text):
            item_id, item, budget, masks = self.items[number]
            if least.get(number, budget + 1) == 0:
                continue
            window = text[max(0, first):after]
            distance = 0 if item in window else edit_distance_within(item, masks, window)
            if distance <= budget:
                least[number] = min(distance, least.get(number, distance))
        return [{"item_id": self.items[n][0], "distance": d} for n, d in sorted(least.items())]


def item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of limited size, one at a time on the driver."""
    block, size = [], 0
    for row in items.where(F.col(text).isNotNull()).select(item_id, text).toLocalIterator():
        if block and size + len(row[1]) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1])
    yield block


def _searcher(block: Broadcast, name: str, error_rate: float) -> Callable[[pa.Array], pa.Array]:
    def search(texts: pa.Array) -> pa.Array:
        if name not in _FINDERS:
            _FINDERS[name] = ItemFinder(block.value, error_rate)
        return pa.array([_FINDERS[name].find(t.as_py()) for t in texts], FOUND)

    return search


def found_items(text: Column, items: DataFrame, item_id: str = "item_id", item_text: str = "text",
                error_rate: float = ERROR_RATE) -> Column:
    """The benchmark items that a text contains: an array of (item_id, distance).

    Items go to the executors in blocks of limited size; each block is one
    more search of the same texts. NULL and empty texts contain nothing, and
    NULL or empty items are never found. Repeated items are found repeatedly.
    """
    spark = items.sparkSession
    ship_package(spark)
    found = []
    for block in item_blocks(items, item_id, item_text):
        search = _searcher(spark.sparkContext.broadcast(block), uuid.uuid4().hex, error_rate)
        found.append(F.arrow_udf(search, "array<struct<item_id: bigint, distance: int>>")(text))
    return F.concat(*found)


def find_contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                       text: str = "text", **options) -> DataFrame:
    """One row per document and benchmark item that it contains.

    Returns the id column, ``item_id`` and ``distance`` (least number of edits
    between the item and a part of the text). Repeated rows are all reported.
    """
    hits = found_items(F.col(text), items, **options)
    return docs.select(F.col(id_column), F.inline(hits))


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text",
                      **options) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    return docs.where(F.size(found_items(F.col(text), items, **options)) == 0)
