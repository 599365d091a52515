"""Exact Levenshtein distance between a pattern and its best-matching substring in a text."""

from collections.abc import Iterator


def find_closest_passage(
    pattern: str, text: str, max_edits: int
) -> tuple[int, int, int] | None:
    """Return (distance, start, end) of the substring of ``text`` closest to ``pattern``, or None beyond ``max_edits``.

    Ties are broken by earliest end, then by shortest length. ``max_edits`` must be less than the length of the
    pattern.
    """
    if (start := text.find(pattern)) >= 0:
        return 0, start, start + len(pattern)
    if not max_edits or not text:
        return None
    distances = list(_iter_edit_distances(pattern, text))
    if (min_distance := min(distances)) > max_edits:
        return None
    end = distances.index(min_distance) + 1
    reverse_distances = _iter_edit_distances(pattern[::-1], text[:end][::-1])
    length = next(
        length
        for length, distance in enumerate(reverse_distances, 1)
        if distance == min_distance
    )
    return min_distance, end - length, end


def _iter_edit_distances(pattern: str, text: str) -> Iterator[int]:
    """Yield the minimum edit distance of any substring ending at each character of ``text`` (Myers, 1999).

    Each column of the dynamic programming matrix is encoded as two bit vectors, the positive and negative vertical
    deltas, so a character costs only a few integer operations.
    """
    char_masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    column_mask = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    vert_pos = column_mask
    vert_neg = 0
    distance = len(pattern)
    for character in text:
        matches = char_masks.get(character, 0) | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_bit) - bool(horiz_neg & last_bit)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & column_mask
        vert_neg = horiz_pos & diag_zero & column_mask
        yield distance
