"""A minimal acyclic finite-state transducer from words to token ids, in a memory-mappable array."""

from collections.abc import Mapping
from itertools import groupby
from os.path import commonprefix

import numpy as np

from fleetpanel.llm import ragged

# An arc label is either a byte value or the end-of-word marker.
_END_LABEL = 256
_N_LABELS = 257


def compile_transducer(lexicon: Mapping[bytes, tuple[int, ...]]) -> np.ndarray:
    """Compile the minimal transducer that maps each word in ``lexicon`` to its token ids.

    Each id is emitted as soon as the input prefix determines it. States then differ only in their
    continuations, so deduplicating them shares all suffixes that produce the same ids.
    """
    state_ids = {(): 0}

    def build_state(words: list[bytes], depth: int, n_emitted: int) -> int:
        arcs = []
        for byte, group in groupby(words, lambda word: word[depth : depth + 1]):
            group = list(group)
            ids = (
                lexicon[group[0]]
                if len(group) == 1
                else commonprefix([*map(lexicon.get, group)])
            )
            target = build_state(group, depth + 1, len(ids)) if byte else 0
            arcs.append((byte[0] if byte else _END_LABEL, target, ids[n_emitted:]))
        return state_ids.setdefault(tuple(sorted(arcs)), len(state_ids))

    root = build_state(sorted(lexicon), 0, 0)
    arcs = [(state_id, *arc) for state, state_id in state_ids.items() for arc in state]
    sections = (
        [root, len(arcs)],
        [state_id * _N_LABELS + label for state_id, label, _, _ in arcs],
        [target for _, _, target, _ in arcs],
        ragged.lengths_to_offsets([len(ids) for *_, ids in arcs]),
        [token_id for *_, ids in arcs for token_id in ids],
    )
    return np.concatenate([np.array(section, np.int64) for section in sections])


class Transducer:
    """A zero-copy view of a compiled transducer, so workers can share one memory-mapped file."""

    def __init__(self, array: np.ndarray):
        self.root, n_arcs = array[:2]
        self.arcs, self.targets, self.output_offsets, self.outputs = np.split(
            np.asarray(array[2:]), [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]
        )

    def look_up(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets for a batch of words. Unknown words produce no ids."""
        lengths = np.diff(offsets)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END_LABEL)
        word_idx = np.arange(len(lengths))
        states, cursors = np.full(len(word_idx), self.root), offsets[:-1] + word_idx
        n_emitted, n_ids = np.zeros((2, len(word_idx)), np.int64)
        emissions = [np.empty((4, 0), np.int64)]
        while len(word_idx):
            arcs, found = ragged.find(self.arcs, states * _N_LABELS + labels[cursors])
            word_idx, cursors, n_emitted, arcs = (
                x[found] for x in (word_idx, cursors, n_emitted, arcs)
            )
            starts = self.output_offsets[arcs]
            counts = self.output_offsets[arcs + 1] - starts
            emissions.append(
                np.stack([x[counts > 0] for x in (word_idx, n_emitted, starts, counts)])
            )
            n_emitted, active = n_emitted + counts, labels[cursors] != _END_LABEL
            n_ids[word_idx[~active]] = n_emitted[~active]
            word_idx, cursors, n_emitted = (
                word_idx[active],
                cursors[active] + 1,
                n_emitted[active],
            )
            states = self.targets[arcs[active]]
        emissions = np.concatenate(emissions, axis=1)
        word_idx, positions, starts, counts = emissions[:, n_ids[emissions[0]] > 0]
        id_offsets = ragged.lengths_to_offsets(n_ids)
        ids = np.empty(id_offsets[-1], np.int32)
        ids[ragged.concat_ranges(id_offsets[word_idx] + positions, counts)] = (
            self.outputs[ragged.concat_ranges(starts, counts)]
        )
        return ids, id_offsets
