"""Tokenize a character stream into vocabulary pieces using streaming Viterbi decoding.

Each character boundary stores a backpointer: the last piece of the best path to that boundary. A future piece can only
start within one maximum piece length of the current position, so only paths to those boundaries survive. Once they
converge on a single boundary, everything before it is final and can be emitted and dropped from the buffer.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

# The last piece of the best path to a boundary, and that path's score.
ViterbiStep = tuple[str, float]

_MAX_CACHE_ENTRIES = 1 << 17

# The unigram model scores an unknown character this far below the log-probability of the rarest piece.
_UNKNOWN_PENALTY = 10.0


class StreamingViterbi(ABC):
    """Base class for streaming Viterbi decoders. A character missing from ``scores`` becomes its own piece."""

    def __init__(self, scores: Mapping[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores))
        self._prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        self._advance = lru_cache(_MAX_CACHE_ENTRIES)(self._pieces_ending)

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path as soon as they are known to be final.

        Paths can only converge when one of them is pruned, so convergence is checked only then. In typical text they
        converge within a few pieces. Otherwise, as in a long run of one letter, the backpointers stay buffered and the
        checks back off exponentially, so the result is always exact and the running time is linear.
        """
        window: list[ViterbiStep] = [("", 0.0)]
        prefix, next_check = "", 0
        advance = self._advance
        best_step = self._best_step
        for character in characters:
            prev_prefix_len = len(prefix)
            prefix, candidates = advance(prefix + character)
            window.append(best_step(window, candidates))
            if len(prefix) <= prev_prefix_len and len(window) >= next_check:
                if convergence_point := _find_convergence_point(window, len(prefix)):
                    yield from _backtrack(window, convergence_point)
                    del window[:convergence_point]
                next_check = 2 * len(window) if len(window) > 2 * self.longest else 0
        yield from _backtrack(window, len(window) - 1)

    @abstractmethod
    def _best_step(
        self, window: list[ViterbiStep], candidates: tuple[str, ...]
    ) -> ViterbiStep:
        """Select the best piece ending at the next boundary. ``candidates`` is ordered longest first."""

    def _pieces_ending(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix of ``text`` that is a prefix of some piece, and all suffixes that are pieces."""
        while len(text) > 1 and text not in self._prefixes:
            text = text[1:]
        return text, (
            *(
                text[start:]
                for start in range(len(text) - 1)
                if text[start:] in self.scores
            ),
            text[-1],
        )


class UnigramViterbi(StreamingViterbi):
    """Unigram decoder that maximizes the sum of log-probability scores. Ties go to the longer last piece."""

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._unknown = min(scores.values()) - _UNKNOWN_PENALTY

    def _best_step(
        self, window: list[ViterbiStep], candidates: tuple[str, ...]
    ) -> ViterbiStep:
        steps = [
            (piece, window[-len(piece)][1] + self.scores.get(piece, self._unknown))
            for piece in candidates
        ]
        return max(steps, key=lambda step: step[1])


class BpeViterbi(StreamingViterbi):
    """Decoder that reproduces byte-pair encoding (BPE), treating scores as merge priorities.

    A sequence of pieces is the BPE tokenization if and only if re-encoding each adjacent pair from its characters
    yields the same pair (Berglund and van der Merwe, NCMA 2023). Each step is therefore either valid or invalid, and
    exactly one path reaches each boundary.
    """

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._may_follow = lru_cache(_MAX_CACHE_ENTRIES)(self._merge_into_themselves)

    def _best_step(
        self, window: list[ViterbiStep], candidates: tuple[str, ...]
    ) -> ViterbiStep:
        for piece in candidates:
            if len(piece) == 1 or self._may_follow(window[-len(piece)][0], piece):
                break
        return piece, 0.0

    def _merge_into_themselves(self, prev_piece: str, piece: str) -> bool:
        symbols = list(prev_piece + piece)
        scores = self.scores
        while True:
            best_score, best_index = None, 0
            for index in range(1, len(symbols)):
                score = scores.get(symbols[index - 1] + symbols[index])
                if score is not None and (best_score is None or score > best_score):
                    best_score, best_index = score, index
            if best_score is None:
                return symbols == ([prev_piece, piece] if prev_piece else [piece])
            symbols[best_index - 1] += symbols.pop(best_index)


def _find_convergence_point(window: list[ViterbiStep], prefix_len: int) -> int:
    """Return the latest boundary shared by the paths to the last ``prefix_len`` + 1 boundaries."""
    frontier = set(range(len(window) - 1 - prefix_len, len(window)))
    while len(frontier) > 1:
        frontier.remove(last := max(frontier))
        frontier.add(last - len(window[last][0]))
    return frontier.pop()


def _backtrack(window: list[ViterbiStep], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(window[boundary][0])
        boundary -= len(pieces[-1])
    return pieces[::-1]
