"""An in-memory LSH index that each task uses to search a batch of texts for a bounded block of benchmark items."""

import logging
import random
import sys
from collections.abc import Iterator, Sequence
from functools import cached_property
from math import sqrt
from typing import NamedTuple

import numpy as np

from fareline.llm.cgk import HashTable, RandomWalk
from fareline.llm.edit_distance import find_closest_passage
from fareline.llm.tasks import positions_within_runs

log = logging.getLogger(__name__)

MAX_REPETITIONS = 64

_SPACE = ord(" ")
_FIRST_UNSPACED_SCRIPT = 0x0E00
_SHORTEST_TAIL, _LONGEST_TAIL = 32, 512
_RECALL_TRIALS = 1_000
_MAX_TRIAL_CHARACTERS = 1_000_000
_Z_SCORE_ONE_SIDED_95 = 1.645


class Match(NamedTuple):
    """An item's closest passage in a text. Offsets are code points in the original text; ``end`` is exclusive."""

    item_id: int | None
    edits: int
    start: int
    end: int


class NormalisedTexts:
    """Concatenated, lowercased texts, reduced to their alphanumeric runs with a single space after each run."""

    def __init__(self, texts: Sequence[str], folding_table: np.ndarray):
        folded = folding_table.take(
            np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
        )
        keep_mask = folded != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        self._origins = np.flatnonzero(keep_mask)
        self._original_bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self._codes = folded[self._origins]
        self.bounds = np.searchsorted(self._origins, self._original_bounds)
        self.symbols = self._codes.astype(np.uint8)

    @cached_property
    def word_starts(self) -> np.ndarray:
        """Word start offsets. Scripts from Thai (U+0E00) onwards often lack spaces, so each such character counts."""
        is_word_start = self._codes >= _FIRST_UNSPACED_SCRIPT
        is_word_start[:1] = True
        is_word_start[1:] |= self._codes[:-1] == _SPACE
        return np.flatnonzero(is_word_start)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def passage(self, start: int, end: int) -> str:
        return self._codes[start:end].tobytes().decode("utf-32-le")

    def original_place(self, text_id: int, position: int) -> int:
        return int(self._origins[position] - self._original_bounds[text_id])


class BenchmarkIndex:
    """An LSH index over ``items`` (id and text), with as many hash tables as needed to reach ``target_recall``.

    Each item is indexed as one full-length window, plus suffix windows starting at each of its last words. The suffixes
    give an edited copy more chances to collide when the first walk goes out of sync, at no cost on the corpus side.
    Tables are added until copies with the maximum number of edits, applied at random positions, are found at the
    target rate with 95% confidence. ``recall`` holds the measured rate. A warning is logged if ``MAX_REPETITIONS``
    tables do not reach the target, which can happen with single-word items.
    """

    def __init__(
        self,
        items: Sequence[tuple[int | None, str]],
        max_edit_ratio: float,
        target_recall: float,
    ):
        self._folding = _build_case_folding_table()
        self._item_ids = [item_id for item_id, _ in items]
        indexed = NormalisedTexts([text for _, text in items], self._folding)
        self._items = [
            indexed.passage(start, end).rstrip()
            for start, end in zip(indexed.bounds, indexed.bounds[1:])
        ]
        self._lengths = np.array([len(item) for item in self._items], np.int64)
        self._max_edits = np.where(
            self._lengths >= _SHORTEST_TAIL, self._lengths * max_edit_ratio, 0
        ).astype(np.int64)

        starts, item_indices = indexed.word_starts, indexed.owners(indexed.word_starts)
        ends, word_indices = indexed.bounds[
            item_indices + 1
        ] - 1, positions_within_runs(np.bincount(item_indices))
        min_lengths = np.clip(
            self._lengths[item_indices] // 2, _SHORTEST_TAIL // 2, _SHORTEST_TAIL
        )
        selected = (word_indices == 0) | (
            (min_lengths <= ends - starts) & (ends - starts <= _LONGEST_TAIL)
        )
        starts, ends, self._window_items = (
            starts[selected],
            ends[selected],
            item_indices[selected],
        )
        self._window_offsets = starts - indexed.bounds[self._window_items]

        self.tables: list[HashTable] = []
        self.recall = 1.0
        if len(starts):
            tables = (
                HashTable(RandomWalk(seed), indexed.symbols, starts, ends)
                for seed in range(MAX_REPETITIONS)
            )
            self._add_tables(tables, target_recall)

    def search(self, texts: Sequence[str]) -> list[list[Match]]:
        """Return, for each text, the closest passage to every item that matches within its edit distance limit."""
        corpus = NormalisedTexts(texts, self._folding)
        best_matches: list[dict[int, Match]] = [{} for _ in texts]
        for item, text_id, start, end in self._candidate_passages(corpus):
            current_best = best_matches[text_id].get(item)
            limit = (
                current_best.edits - 1 if current_best else int(self._max_edits[item])
            )
            if limit >= 0 and (
                hit := find_closest_passage(
                    self._items[item], corpus.passage(start, end), limit
                )
            ):
                first, last = (
                    corpus.original_place(text_id, start + offset)
                    for offset in (hit[1], hit[2] - 1)
                )
                best_matches[text_id][item] = Match(
                    self._item_ids[item],
                    hit[0],
                    first,
                    min(last + 1, len(texts[text_id])),
                )
        return [list(matches.values()) for matches in best_matches]

    def _candidate_passages(
        self, corpus: NormalisedTexts
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return (item index, text index, start, end) for colliding windows, padded by the edit limit and merged."""
        if not self.tables:
            return iter(())
        collisions = [
            table.collisions(corpus.symbols, corpus.word_starts)
            for table in self.tables
        ]
        positions, windows = map(np.concatenate, zip(*collisions))
        items = self._window_items[windows]
        text_ids = corpus.owners(positions)
        aligned = positions - self._window_offsets[windows]
        order = np.lexsort((aligned, text_ids, items))
        items = items[order]
        text_ids = text_ids[order]
        aligned = aligned[order]
        starts = np.maximum(aligned - self._max_edits[items], corpus.bounds[text_ids])
        ends = np.minimum(
            aligned + self._lengths[items] + self._max_edits[items],
            corpus.bounds[text_ids + 1] - 1,
        )
        is_first = np.ones(len(items), bool)
        is_first[1:] = (
            (items[1:] != items[:-1])
            | (text_ids[1:] != text_ids[:-1])
            | (starts[1:] > ends[:-1])
        )
        is_last = np.roll(is_first, -1)
        return zip(
            items[is_first].tolist(),
            text_ids[is_first].tolist(),
            starts[is_first].tolist(),
            ends[is_last].tolist(),
        )

    def _add_tables(self, tables: Iterator[HashTable], target_recall: float) -> None:
        source_items, copies = self._edited_copies()
        found = np.zeros(len(source_items), bool)
        for table in tables:
            self.tables.append(table)
            positions, windows = table.collisions(copies.symbols, copies.word_starts)
            copy_ids = copies.owners(positions)
            found[copy_ids[source_items[copy_ids] == self._window_items[windows]]] = (
                True
            )
            self.recall = float(found.mean())
            standard_error = sqrt(self.recall * (1 - self.recall) / len(found))
            if self.recall - _Z_SCORE_ONE_SIDED_95 * standard_error >= target_recall:
                return
        log.warning(
            "%d repetitions find only %.0f%% of the most edited copies",
            len(self.tables),
            100 * self.recall,
        )

    def _edited_copies(self) -> tuple[np.ndarray, NormalisedTexts]:
        rng = random.Random(0)
        source_items = []
        copies = []
        total_chars = 0
        non_empty_items = np.flatnonzero(self._lengths).tolist()
        while len(copies) < _RECALL_TRIALS and total_chars < _MAX_TRIAL_CHARACTERS:
            source_items.append(rng.choice(non_empty_items))
            item = self._items[source_items[-1]]
            characters = list(item)
            for position in rng.sample(
                range(len(item)), self._max_edits[source_items[-1]]
            ):
                characters[position] = rng.choice(
                    ["", rng.choice(item), rng.choice(item) + item[position]]
                )
            copies.append("".join(characters))
            total_chars += len(item)
        return np.array(source_items), NormalisedTexts(copies, self._folding)


def _build_case_folding_table() -> np.ndarray:
    """Build a lookup table that maps alphanumeric code points to lowercase and all others to a space."""
    table = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = table.view("<U1")
    table[~np.strings.isalnum(characters)] = _SPACE
    for code_point in np.flatnonzero(np.strings.istitle(characters)):
        table[code_point] = ord(chr(code_point).lower()[0])
    return table
