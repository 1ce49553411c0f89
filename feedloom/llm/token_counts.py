"""Single-pass WordPiece token counting that does not materialise the tokens.

Greedy longest-match-first tokenisation normally backtracks after every piece. Here each node of the
vocabulary trie stores a failure link to the suffix that remains after popping the matched pieces,
along with the number of pieces popped (LinMaxMatch; Song et al. 2021). No character is read twice.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from feedloom.llm import tasks
from feedloom.llm.ragged import Ragged
from feedloom.llm.vocabularies import CONTINUATION_PREFIX

# Words are split on whitespace, and each punctuation mark or ASCII symbol is a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[^\s{_PUNCTUATION}]+|[{_PUNCTUATION}]")
_WORD_START, _WORD_MIDDLE, _DEAD_END = 0, 1, -1


class PieceCounter:
    """A vocabulary trie with separate roots for word-initial and continuation pieces."""

    def __init__(self, pieces: Iterable[str]):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self._failure = [_DEAD_END] * len(self._children)
        self._popped = [0] * len(self._children)
        queue = deque([_WORD_START, _WORD_MIDDLE])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _WORD_MIDDLE, 1
                    continue
                fallback = self._failure[parent]
                popped = self._popped[parent]
                while (
                    fallback != _DEAD_END and character not in self._children[fallback]
                ):
                    fallback, popped = (
                        self._failure[fallback],
                        popped + self._popped[fallback],
                    )
                if fallback != _DEAD_END:
                    self._failure[node], self._popped[node] = (
                        self._children[fallback][character],
                        popped,
                    )

    def _insert(self, piece: str) -> int:
        node = _WORD_START
        if piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX:
            node = _WORD_MIDDLE
            piece = piece.removeprefix(CONTINUATION_PREFIX)
        for character in piece:
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching fails."""
        children = self._children
        failure = self._failure
        popped = self._popped
        node, num_pieces = _WORD_START, 0
        for character in word:
            while character not in children[node]:
                node, num_pieces = failure[node], num_pieces + popped[node]
                if node == _DEAD_END:
                    return 0
            node = children[node][character]
        while node > _WORD_MIDDLE:
            node, num_pieces = failure[node], num_pieces + popped[node]
        return 0 if node == _DEAD_END else num_pieces


def count_tokens(
    docs: DataFrame, pieces: Iterable[str], text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` using the WordPiece vocabulary ``pieces``.

    A word that cannot be tokenised counts as one unknown token. There is no length limit on texts or
    words. Null and blank texts count as 0. The longest match is unique, so there are no ties.
    Duplicate rows are counted independently, empty input gives empty output, and existing columns
    with the same names as the output columns are overwritten.
    """
    counter_bc = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces))

    def count_batch(texts: pa.Array) -> tasks.Columns:
        count_pieces = counter_bc.value.count

        def count_chunk(chunk: str) -> tuple[int, int, int]:
            counts = [count_pieces(word) for word in _WORD_PATTERN.findall(chunk)]
            num_unknown = counts.count(0)
            return len(counts), sum(counts) + num_unknown, num_unknown

        chunks = pc.ascii_split_whitespace(texts)
        encoded = chunks.flatten().dictionary_encode()
        chunk_ids = Ragged(encoded.indices.to_numpy(), chunks.offsets.to_numpy())
        chunk_counts = np.fromiter(
            map(count_chunk, encoded.dictionary.to_pylist()), np.dtype((np.int64, 3))
        )
        return [
            chunk_ids.reduce(np.take(column, chunk_ids.values))
            for column in chunk_counts.T
        ]

    schema_ddl = "n_words bigint, n_tokens bigint, n_unknown bigint"
    return tasks.with_fields(
        docs,
        tasks.text_or_empty(text_col),
        count_batch,
        schema_ddl,
        4 * tasks.SLICE_BYTES,
    )
