"""Word-level signals for batches of texts: quality metrics for labelling heuristics and hashed features for a model."""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WORD_BUCKETS = 1 << 11
SHAPE_BUCKETS = 1 << 11
N_FEATURES = WORD_BUCKETS + SHAPE_BUCKETS

# RE2 patterns for the flags that make up a word's shape.
WORD_SHAPE_PATTERNS = {
    "plain": r"""^[("'«“¿¡]?\pL[\p{Ll}\p{Lo}\p{Lm}\pM'’、，。-]*[)"'»”]?[.,;:?!]?$""",
    "short": r"^\pL\p{Ll}{0,2}[.,]?$",
    "closing": r"[\pL\pM\pN][.?!]$|。",
    "shouted": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "noisy": r"[|#*~^<>{}\\]|[!?$%&=+_]{2}|^[^\pL\pN]+$",
}

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The whitespace-delimited words of ``texts``. Context-independent values are computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        self._spellings = words.dictionary
        codes = words.indices.to_numpy()
        is_word = codes != self._spellings.index("").as_py()
        self._codes = codes[is_word].astype(np.intp)
        self.owners = pc.list_parent_indices(word_lists).to_numpy()[is_word]
        self.counts = np.bincount(self.owners, minlength=len(texts))

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average the per-word ``values`` within each text. Texts with no words get 0."""
        return np.bincount(self.owners, values, len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def measures(self) -> dict[str, np.ndarray]:
        """Return word ratios per text. Prose metrics skip words that end a repeated trigram or adjoin a noisy word."""
        shape_masks = {
            name: (self._shapes & (1 << bit)) > 0
            for bit, name in enumerate(WORD_SHAPE_PATTERNS)
        }
        is_prose = ~self._echoes
        same_text = self.owners[1:] == self.owners[:-1]
        is_prose[1:] &= ~(shape_masks["noisy"][:-1] & same_text)
        is_prose[:-1] &= ~(shape_masks["noisy"][1:] & same_text)
        is_first_occurrence = ~pd.Index(self._word_in_text).duplicated()
        return {
            **{
                name: self.mean(shape_masks[name] & is_prose)
                for name in ("plain", "short", "closing")
            },
            **{name: self.mean(shape_masks[name]) for name in ("shouted", "noisy")},
            "echoed": self.mean(self._echoes),
            # Vocabulary size in prose grows roughly with the square root of text length (Heaps' law).
            "variety": self.mean(is_first_occurrence & shape_masks["plain"] & is_prose)
            * np.sqrt(self.counts),
        }

    def features(self) -> np.ndarray:
        """Return two rows of per-word hash buckets: one for the lowercased word, one for its shape and repetition flag."""
        lowercased = pc.utf8_lower(self._spellings).to_numpy(zero_copy_only=False)
        word_buckets = pd.util.hash_array(lowercased, categorize=False) % WORD_BUCKETS
        shape_buckets = (
            pd.util.hash_array(np.arange(2 << len(WORD_SHAPE_PATTERNS))) % SHAPE_BUCKETS
            + WORD_BUCKETS
        )
        return np.stack(
            [word_buckets[self._codes], shape_buckets[2 * self._shapes + self._echoes]]
        ).view(np.int64)

    @cached_property
    def _shapes(self) -> np.ndarray:
        shapes = np.zeros(len(self._spellings), np.uint8)
        for bit, pattern in enumerate(WORD_SHAPE_PATTERNS.values()):
            shapes[
                pc.match_substring_regex(self._spellings, pattern).to_numpy(
                    zero_copy_only=False
                )
            ] |= (1 << bit)
        return shapes[self._codes]

    @cached_property
    def _word_in_text(self) -> np.ndarray:
        return (self.owners * len(self._spellings) + self._codes).view(np.uint64)

    @cached_property
    def _echoes(self) -> np.ndarray:
        """Boolean mask of words that end a trigram seen earlier in the same text."""
        keys = self._word_in_text
        is_repeat = np.zeros(len(self.owners), bool)
        is_repeat[2:] = pd.Index(
            (keys[:-2] * _HASH_MULTIPLIER + keys[1:-1]) * _HASH_MULTIPLIER + keys[2:]
        ).duplicated()
        return is_repeat
