"""Myers' bit-parallel edit distance (1999), vectorised over many pattern-text pairs."""

from collections.abc import Sequence

import numpy as np

WORD_BITS = 64


class Patterns:
    """Search patterns, each encoded as one bitmask per distinct character.

    Masks are uint64 if every pattern fits in a machine word, and arbitrary-precision integers otherwise.
    """

    def __init__(self, patterns: Sequence[str]):
        masks: dict[int, int] = {-1: 0}
        for pattern_id, pattern in enumerate(patterns):
            for position, character in enumerate(pattern):
                key = pattern_id << 32 | ord(character)
                masks[key] = masks.get(key, 0) | 1 << position
        self.lengths = np.array([len(pattern) for pattern in patterns], np.int64)
        dtype = np.uint64 if self.lengths.max(initial=0) <= WORD_BITS else object
        self._keys = np.array(sorted(masks))
        self._masks = np.array([masks[key] for key in self._keys.tolist()], dtype)
        self._full = np.array([(1 << len(pattern)) - 1 for pattern in patterns], dtype)

    def search(
        self,
        pattern_ids: np.ndarray,
        text: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the edit distance and end offset of the best substring match for each pattern and code point range.

        ``vp`` and ``vn`` hold the positive and negative vertical deltas of one column of the distance matrix;
        ``hp`` and ``hn`` hold the horizontal deltas.
        """
        order = np.argsort(starts - ends, kind="stable")
        pattern_ids, starts, widths = (
            pattern_ids[order],
            starts[order],
            (ends - starts)[order],
        )
        full_mask, score = self._full[pattern_ids], self.lengths[pattern_ids]
        high_bit, vp, vn = (
            full_mask ^ (full_mask >> 1),
            full_mask,
            np.zeros_like(full_mask),
        )
        best_score, best_end = score.copy(), starts.copy()
        # Ranges are sorted by descending length, so the active ones always form a prefix.
        for step, num_active in enumerate(
            np.searchsorted(-widths, -np.arange(widths.max(initial=0)))
        ):
            full_mask, high_bit, vp, vn, score = (
                array[:num_active] for array in (full_mask, high_bit, vp, vn, score)
            )
            match_mask = self._masks_of(
                pattern_ids[:num_active], text[starts[:num_active] + step]
            )
            diagonal = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
            hp, hn = vn | ~(diagonal | vp), vp & diagonal
            score = score + ((hp & high_bit) != 0) - ((hn & high_bit) != 0)
            vp = (hn << 1 | ~(diagonal | hp << 1)) & full_mask
            vn = hp << 1 & diagonal & full_mask
            improved = np.flatnonzero(score < best_score[:num_active])
            best_score[improved], best_end[improved] = (
                score[improved],
                starts[improved] + step + 1,
            )
        inverse_order = np.argsort(order)
        return best_score[inverse_order], best_end[inverse_order]

    def _masks_of(self, pattern_ids: np.ndarray, characters: np.ndarray) -> np.ndarray:
        lookup_keys = pattern_ids << 32 | characters
        indices = np.searchsorted(self._keys, lookup_keys, "right") - 1
        return self._masks[np.where(self._keys[indices] == lookup_keys, indices, 0)]
