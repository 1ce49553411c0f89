"""Exact nearest-neighbor search over sparse vectors using a block-max inverted index (Ding and Suel 2011).

Each term's posting list is split into runs, one per block of consecutive examples, and each run stores
its maximum weight. These maxima give an upper bound on the score of any example in a block. Blocks are
scored in descending order of that bound, and those that cannot beat the current top k are pruned.
"""

import numpy as np

from feedloom.llm.ragged import Ragged, is_run_start, spans


class BlockMaxIndex:
    """Inverted index where ``vectors.row(i)`` holds the terms of example ``i``. Weights must be positive."""

    def __init__(
        self,
        vectors: Ragged,
        weights: np.ndarray,
        term_count: int,
        block_size: int = 64,
    ):
        order = np.argsort(vectors.values, kind="stable")
        terms, (blocks, self._places) = vectors.values[order], np.divmod(
            vectors.owners[order], block_size
        )
        starts = np.flatnonzero(is_run_start(terms) | is_run_start(blocks))
        self._runs = Ragged(weights[order], np.append(starts, len(order)))
        self._run_blocks, self._run_lengths = blocks[starts], self._runs.lengths
        self._run_maxima = self._runs.reduce(self._runs.values, np.maximum)
        self._first_runs = np.searchsorted(terms[starts], np.arange(term_count + 1))
        self._block_size = block_size

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``count`` examples with a positive dot product and their scores, highest first.

        Ties are broken by lowest example index.
        """
        run_counts = self._first_runs[terms + 1] - self._first_runs[terms]
        runs = spans(self._first_runs[terms], run_counts)
        query_weights = np.repeat(weights, run_counts)
        bounds = np.bincount(
            self._run_blocks[runs], query_weights * self._run_maxima[runs]
        )
        candidates = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]
        examples = np.zeros(0, np.int64)
        scores = np.zeros(0)
        step = 8
        while len(candidates):
            batch_examples, batch_scores = self._score(
                candidates[:step], runs, query_weights, len(bounds)
            )
            examples = np.append(examples, batch_examples)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((examples, -scores))[:count]
            examples = examples[top_k]
            scores = scores[top_k]
            candidates = candidates[step:]
            step = 4 * step
            if len(top_k) == count:
                may_win_tie = (bounds[candidates] == scores[-1]) & (
                    candidates * self._block_size < examples[-1]
                )
                candidates = candidates[(bounds[candidates] > scores[-1]) | may_win_tie]
        return examples, scores

    def _score(
        self,
        blocks: np.ndarray,
        runs: np.ndarray,
        query_weights: np.ndarray,
        block_count: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score the examples in ``blocks``, summing in the same order as the bounds so rounding cannot exceed them."""
        slots = np.full(block_count, -1)
        slots[blocks] = np.arange(len(blocks))
        slots = slots[self._run_blocks[runs]]
        is_selected = slots >= 0
        lengths = self._run_lengths[runs[is_selected]]
        postings = spans(self._runs.offsets[runs[is_selected]], lengths)
        indices = (
            np.repeat(slots[is_selected], lengths) * self._block_size
            + self._places[postings]
        )
        scores = np.bincount(
            indices,
            np.repeat(query_weights[is_selected], lengths)
            * self._runs.values[postings],
        )
        hits = np.flatnonzero(scores)
        return (
            blocks[hits // self._block_size] * self._block_size
            + hits % self._block_size,
            scores[hits],
        )
