"""Byte-pair encoding as a deterministic transducer that emits token counts.

A state is the suffix of the current word whose tokenization can still change. Each input byte triggers
a transition that emits the number of newly finalised tokens; the end of a word flushes the rest. Only
a small part of the automaton is ever visited, so transitions are compiled lazily.
"""

from functools import lru_cache

import numpy as np

from tokentide.llm.arrays.int_map import MISSING, IntMap
from tokentide.llm.tokenizers.byte_bpe import ByteBpe, PreTokenizedBatch, load_byte_bpe

_START_STATE = 0
_LANES = 1 << 14


class CountingTransducer:
    """A token counter that caches up to ``most_transitions`` transitions. A full cache is cleared and rebuilt lazily.

    Each transition is packed into one integer: the next state in the high 32 bits, then 16 bits for
    the token count if the word ends at this byte, then 16 bits for the count if it continues.
    """

    def __init__(self, tokenizer: ByteBpe, most_transitions: int = 1 << 21):
        self.tokenizer = tokenizer
        self._most_transitions = most_transitions
        self._lanes = min(_LANES, most_transitions)
        self._unfinished_tokens = {
            token[:stop] for token in tokenizer.tokens for stop in range(1, len(token))
        }
        self._cuts = lru_cache(maxsize=1 << 16)(self._find_cuts)
        self._forget()

    def run(
        self, words: PreTokenizedBatch, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process each byte range from the start state and return the pending byte counts and token counts."""
        pending_lengths, counts = np.zeros((2, len(starts)), np.int64)
        longest_first = np.argsort(starts - stops)
        for batch_start in range(0, len(starts), self._lanes):
            lanes = longest_first[batch_start : batch_start + self._lanes]
            pending_lengths[lanes], counts[lanes] = self._run_in_lockstep(
                words, starts[lanes], stops[lanes] - starts[lanes]
            )
        return pending_lengths, counts

    def _run_in_lockstep(
        self, words: PreTokenizedBatch, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[list[int], np.ndarray]:
        """Advance all ranges one byte per step. ``lengths`` must be descending so that active ranges come first."""
        data = words.texts.values
        ends_word = words.boundaries[1:]
        states, counts = np.zeros((2, len(starts)), np.int64)
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            if self._transitions.size + n_active > self._most_transitions:
                states = self._restart(states)
            positions = starts[:n_active] + step
            transitions = self._follow(states[:n_active] << 8 | data.take(positions))
            is_word_end = ends_word.take(positions).astype(np.int64)
            counts[:n_active] += (transitions >> 16 * is_word_end) & 0xFFFF
            states[:n_active] = (transitions >> 32) * (1 - is_word_end)
        return [len(self._tails[state]) for state in states.tolist()], counts

    def _follow(self, keys: np.ndarray) -> np.ndarray:
        transitions = self._transitions.get(keys)
        cache_misses = np.flatnonzero(transitions == MISSING)
        if len(cache_misses):
            new_keys, inverse_indices = np.unique(
                keys[cache_misses], return_inverse=True
            )
            compiled = np.array(
                [self._compile(*divmod(key, 256)) for key in new_keys.tolist()]
            )
            self._transitions.add(new_keys, compiled)
            transitions[cache_misses] = compiled[inverse_indices]
        return transitions

    def _compile(self, state: int, byte: int) -> int:
        """Compile the packed transition for reading ``byte`` in ``state``.

        A token extending past the pending suffix must start where the remaining bytes form a token
        prefix. The bytes before a token are tokenized independently of it, so a boundary is final
        once it appears in the tokenizations up to all such start positions.
        """
        suffix = self._tails[state] + byte.to_bytes()
        final_boundaries = boundaries = self._cuts(suffix)
        for start in range(len(suffix)):
            if suffix[start:] in self._unfinished_tokens:
                final_boundaries &= self._cuts(suffix[:start])
        next_state = self._state_of(suffix[final_boundaries.bit_length() - 1 :])
        return (
            next_state << 32
            | (boundaries.bit_count() - 1) << 16
            | final_boundaries.bit_count() - 1
        )

    def _find_cuts(self, word: bytes) -> int:
        """Return a bitmask of token boundaries: the start of the word and the end of each token."""
        return sum((1 << stop for stop in self.tokenizer.token_stops(word)), start=1)

    def _state_of(self, suffix: bytes) -> int:
        state = self._states.setdefault(suffix, len(self._tails))
        if state == len(self._tails):
            self._tails.append(suffix)
        return state

    def _forget(self) -> None:
        self._transitions = IntMap(self._most_transitions)
        self._tails, self._states = [b""], {b"": _START_STATE}

    def _restart(self, states: np.ndarray) -> np.ndarray:
        """Clear the transition cache and return the new ids of the states in use."""
        suffixes = [self._tails[state] for state in states.tolist()]
        self._forget()
        return np.array([self._state_of(suffix) for suffix in suffixes])


@lru_cache(maxsize=1)
def load_transducer(definition: bytes) -> CountingTransducer:
    """Build a transducer from a tokenizer file's contents, cached per worker so later tasks reuse its transitions."""
    return CountingTransducer(load_byte_bpe(definition))
