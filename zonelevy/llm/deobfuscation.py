"""Normalize leetspeak, inserted spacing and repeated letters with a noisy-channel model.

The observed text is modelled as plain text sent through a channel that replaces letters with look-alikes, repeats them
and inserts punctuation or spaces between them. Each observed character therefore has a few arcs, one per candidate
symbol, weighted by the channel cost. Viterbi decoding finds the most likely path through this lattice under the
channel model and a character language model combined.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from zonelevy.llm.frames import make_text_udf, aggregate_counts, valid_text
from zonelevy.llm.memo import cache_per_worker, remembering
from zonelevy.llm.ragged import Ragged, offsets_from_lengths, concat_ranges
from zonelevy.llm.words import (
    Words,
    hash_to_buckets,
    is_letter_or_mark,
    mix64,
    map_code_points,
)

# The letters that digits and symbols commonly stand for.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "#": "h",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Channel costs in nats: look-alike substitution, inserted punctuation, inserted space, doubled and elongated letter.
SWAPPED = 3.0
INSERTED = 2.0
SPACED = 0.5
DOUBLED = 6.0
STRETCHED = 0.5
# Cost of a spurious space in a word that is not spelled out letter by letter. Most spaces are real word boundaries.
SPLIT_COST = 10.0

_NOTHING, _BREAK = 0, ord(" ")
# A state packs the last four symbols of the current word, 16 bits each.
_CONTEXT_LENGTH = 4
# Fallback probability of a symbol when no counts are available.
_BASELINE_PROBABILITY = 1 / 64
# At the start or end of a word, these characters are always treated as a word break.
_PUNCTUATION = "\"'),-.:;?[]{}%&<>=/\\_~"
# A token made up only of look-alikes may be a word, unless it is a number or an amount.
_LOOK_ALIKES_ALONE, _NUMBER = (
    f"^[{re.escape(''.join(LOOK_ALIKES))} ]{{3,}}$",
    "^[#$€(+]?[0-9 ]+[!+*€]?$",
)
# Each asterisk inside a word masks one letter, unless the run is too long to be part of a word.
_MAX_MASK_LENGTH = 20
# Beam width at a masking asterisk. Each one multiplies the paths by the alphabet size, so only the cheapest are kept.
PATHS_PER_STAR = 1024
# The alphabet is a to z plus every letter above this relative frequency in the corpus.
_MIN_LETTER_FREQUENCY = 0.002
# Chunk and batch sizes that reduce search time and memory without affecting results.
_STRETCH = 32
_CHARACTERS_AT_ONCE = 2**17
_STEPS_AT_ONCE = 128


def _cells(
    states: np.ndarray, symbols: np.ndarray, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets of the context and of the n-gram (context plus symbol), shortest context first."""
    for length in range(_CONTEXT_LENGTH + 1):
        context = mix64(
            (states & np.uint64(2 ** (16 * length) - 1)) * np.uint64(7)
            + np.uint64(length)
        )
        yield hash_to_buckets(context, bits), hash_to_buckets(context + symbols, bits)


@dataclass(frozen=True)
class CharacterModel:
    """Hashed counts of within-word character n-grams up to length five, including the trailing word break."""

    counts: np.ndarray
    alphabet: str = ascii_lowercase

    def costs(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the negative log-probability of each symbol, interpolated over all context lengths."""
        probability = np.full(len(states), _BASELINE_PROBABILITY, np.float32)
        for context, ngram in _cells(
            states, symbols, len(self.counts).bit_length() - 1
        ):
            context_counts = self.counts[context]
            probability += (
                0.9
                * (
                    np.minimum(self.counts[ngram], context_counts)
                    - context_counts * probability
                )
                / (context_counts + 2)
            )
        return -np.log(probability)


def _context_states(symbols: np.ndarray) -> np.ndarray:
    """Return the state preceding each symbol. Every word in ``symbols`` must end in a break."""
    states = np.zeros(len(symbols), np.uint64)
    in_word = symbols != _BREAK
    for _ in range(_CONTEXT_LENGTH):
        states = np.roll((states << 16 | symbols & 0xFFFF) * in_word, 1)
    return states


def train_character_model(docs: DataFrame, bits: int = 21) -> CharacterModel:
    """Count the character n-grams of the letter runs in every ``text``, hashed into ``2 ** bits`` buckets."""

    def count_ngrams(batch: pa.RecordBatch, table: np.ndarray) -> None:
        words, occurrences = (
            Words.of_kinds(batch["text"], is_letter_or_mark).spellings().distinct()
        )
        padded = words.padded(_BREAK, 0, 1)
        symbols = padded.values.astype(np.uint64)
        occurrences = np.repeat(np.bincount(occurrences), padded.lengths)
        states = _context_states(symbols)
        ngram_ids, _ = pd.factorize(mix64(states) + symbols)
        first_indices = np.flatnonzero(
            np.diff(np.maximum.accumulate(ngram_ids), prepend=-1)
        )
        totals = np.bincount(ngram_ids, occurrences).astype(np.int64)
        for bucket_pair in _cells(states[first_indices], symbols[first_indices], bits):
            for buckets in bucket_pair:
                np.add.at(table, buckets, totals)

    counts = aggregate_counts(
        docs.select(valid_text()), count_ngrams, 2**bits
    ).astype(np.float32)
    total_bucket, unigram_buckets = next(
        _cells(np.zeros(1, np.uint64), np.arange(2**16, dtype=np.uint64), bits)
    )
    # A hash collision can inflate a unigram count, so require the letter to be frequent as a context too.
    _, (context_buckets, _), *_ = _cells(
        np.arange(2**16, dtype=np.uint64), np.uint64(0), bits
    )
    frequent = np.flatnonzero(
        np.minimum(counts[unigram_buckets], counts[context_buckets])
        > _MIN_LETTER_FREQUENCY * counts[total_bucket]
    )
    return CharacterModel(
        counts,
        "".join(
            sorted({*ascii_lowercase, *filter(is_letter_or_mark, map(chr, frequent))})
        ),
    )


def channel_arcs(
    character: str,
    run_length: int,
    is_repeat: bool,
    mask_letters: str = "",
    is_letterless: bool = False,
) -> list[tuple[int, float]]:
    """Return the candidate ``(symbol, cost)`` arcs for a character in a run of ``run_length`` identical ones.

    An asterisk inside a word can decode to any of ``mask_letters``. If the token ``is_letterless``, dropping a
    look-alike is penalized, since there are no letters it could have been inserted between.
    """
    if is_letter_or_mark(character):
        return [(ord(character), 0.0)] + [
            (_NOTHING, DOUBLED if run_length == 2 else STRETCHED)
        ] * is_repeat
    # Outside a word, a run of asterisks is a horizontal rule or decoration.
    letters = mask_letters or (
        "" if character == "*" and run_length > 1 else LOOK_ALIKES.get(character, "")
    )
    deletion_cost = (
        SPACED
        if character.isspace()
        else STRETCHED if is_repeat and not mask_letters else INSERTED
    )
    # A digit between letters is rarely just a word separator.
    penalty = (
        SPLIT_COST
        if is_letterless and letters
        else SWAPPED if character.isdigit() else 0.0
    )
    return [
        (_BREAK, penalty),
        (_NOTHING, penalty + deletion_cost),
        *((ord(letter), SWAPPED) for letter in letters),
    ]


class _Lattices(NamedTuple):
    """Break-terminated rows of step ids, the arc symbols and mask flag for each step id, and the arc costs."""

    steps: Ragged
    symbols: Ragged
    is_mask: np.ndarray
    costs: np.ndarray


def _build_lattices(segments: Ragged, alphabet: str, are_bare: bool) -> _Lattices:
    """Build lattices with one step per character, run-length encoding the part of a run beyond the context length."""
    observed = segments.padded(_BREAK, 0, 1)
    is_run_start = (observed.values != np.roll(observed.values, 1)) | (
        observed.positions == 0
    )
    is_run_start[observed.bounds[1:] - 1] = True
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=len(is_run_start))
    characters = observed.where(is_run_start)
    is_letter, is_look_alike = map_code_points(
        characters.values, is_letter_or_mark, LOOK_ALIKES.__contains__
    )
    in_word = np.roll(is_letter | is_look_alike, 1) & np.roll(
        is_letter | is_look_alike, -1
    )
    is_mask = (
        (characters.values == ord("*"))
        & (in_word > 0)
        & (run_lengths <= _MAX_MASK_LENGTH)
        & (not are_bare)
    )

    # Step bit layout, low to high: code point, two flags, run length capped at 3, repeat flag, remaining run length.
    n_steps = np.where(is_mask, run_lengths, run_lengths.clip(0, _CONTEXT_LENGTH + 1))
    run_offsets = concat_ranges(0, n_steps)
    remaining = np.repeat((run_lengths - _CONTEXT_LENGTH) * ~is_mask, n_steps)
    steps = np.repeat(
        characters.values
        + 2**21 * (is_mask + 2 * are_bare + 4 * run_lengths.clip(0, 3)),
        n_steps,
    )
    steps += 2**25 * (
        (run_offsets > 0) + 2 * remaining * (run_offsets == _CONTEXT_LENGTH)
    )
    bounds = offsets_from_lengths(characters.holding(n_steps).sums())
    steps[bounds[1:] - 1] = -1

    def get_arcs(step: int) -> list[tuple[int, float]]:
        if step < 0:
            return [(_BREAK, 0.0)]
        character = chr(step % 2**21)
        flags = step >> 21
        length = step >> 26
        arcs = channel_arcs(
            character,
            flags >> 2 & 3,
            bool(flags & 16),
            alphabet * (flags & 1),
            bool(flags & 2),
        )
        return (
            [
                (symbol, length * cost)
                for symbol, cost in arcs
                if symbol in (_NOTHING, _BREAK)
            ]
            if length
            else arcs
        )

    step_ids, unique_steps = pd.factorize(steps)
    arcs = list(map(get_arcs, unique_steps.tolist()))
    symbols = Ragged.of_lists(
        [[symbol for symbol, _ in step_arcs] for step_arcs in arcs], np.uint64
    )
    costs = np.array([cost for step_arcs in arcs for _, cost in step_arcs])
    return _Lattices(
        Ragged(step_ids, bounds),
        symbols,
        (unique_steps > 0) & (unique_steps >> 21 & 1 > 0),
        costs,
    )


def _chunk_lattices(lattices: _Lattices, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Split long rows into chunks of about ``length`` steps and return the chunk bounds and initial states.

    Rows are split only after four unambiguous letters. All paths share one state there, so the chunks can be decoded
    independently and still give the best path through the whole row.
    """
    steps, symbols = lattices.steps, lattices.symbols
    unambiguous_symbols = symbols.values[symbols.bounds[:-1]] * (symbols.lengths == 1)
    positions = np.flatnonzero(steps.positions >= length)
    states = np.zeros(len(positions), np.uint64)
    for distance in range(_CONTEXT_LENGTH, 0, -1):
        prev_symbols = unambiguous_symbols[steps.values[positions - distance]]
        positions = positions[prev_symbols > 0]
        states = (states << 16 | prev_symbols & 0xFFFF)[prev_symbols > 0]
    splits = np.flatnonzero(np.diff(positions // length, prepend=-1))
    bounds = np.append(positions[splits], steps.bounds)
    states = np.pad(states[splits], (0, len(steps.bounds)))
    return np.sort(bounds), states[np.argsort(bounds)]


def _trace_back(
    history: list, paths: np.ndarray, is_end: np.ndarray, decoded: np.ndarray
) -> list:
    """Backtrack finished and active paths into ``decoded``. Return the trailing steps that have not yet converged."""
    n_converged = 0 if len(paths) else len(history)
    for step, (positions, symbols, backpointers) in reversed(
        list(enumerate(history, 1))
    ):
        if not n_converged:
            paths = np.unique(paths)
            n_converged = step if len(np.unique(positions[paths])) == len(paths) else 0
        paths = np.append(paths, np.flatnonzero(is_end[positions]))
        decoded[positions[paths]] = symbols[paths]
        paths = backpointers[paths]
    return history[n_converged:]


def _prune_paths(
    positions: np.ndarray, costs: np.ndarray, is_prunable: np.ndarray
) -> np.ndarray:
    """Return a mask that keeps the ``PATHS_PER_STAR`` cheapest prunable paths per position and all non-prunable ones."""
    order = np.flatnonzero(is_prunable)[
        np.lexsort((costs[is_prunable], positions[is_prunable]))
    ]
    keep = ~is_prunable
    keep[order] = (
        np.arange(len(order)) - np.searchsorted(positions[order], positions[order])
        < PATHS_PER_STAR
    )
    return keep


def _viterbi_search(
    lattices: _Lattices,
    model: CharacterModel,
    positions: np.ndarray,
    states: np.ndarray,
    is_end: np.ndarray,
    decoded: np.ndarray,
) -> None:
    """Decode chunks in lockstep from their initial positions and states, writing the best symbols into ``decoded``."""
    steps, arc_symbols, is_mask, arc_costs = lattices
    n_arcs = arc_symbols.lengths
    paths = np.arange(len(positions))
    costs = np.zeros(len(positions))
    history, max_history = [], _STEPS_AT_ONCE
    while len(positions):
        step_ids = steps.values[positions]
        sources = np.repeat(np.arange(len(positions)), n_arcs[step_ids])
        arcs = concat_ranges(arc_symbols.bounds[step_ids], n_arcs[step_ids])
        positions = positions[sources]
        states = states[sources]
        costs = costs[sources] + arc_costs[arcs]
        symbols = arc_symbols.values[arcs]
        symbols[(symbols == _BREAK) & (states == 0)] = _NOTHING
        emitting = np.flatnonzero(symbols)
        costs[emitting] += model.costs(states[emitting], symbols[emitting])
        states[emitting] = (states[emitting] << 16 | symbols[emitting] & 0xFFFF) * (
            symbols[emitting] != _BREAK
        )

        node_ids, nodes = pd.factorize(mix64(states) + positions.view(np.uint64))
        min_costs = np.full(len(nodes), np.inf)
        best = np.full(len(nodes), len(positions))
        np.minimum.at(min_costs, node_ids, costs)
        min_cost_paths = np.flatnonzero(costs == min_costs[node_ids])
        np.minimum.at(best, node_ids[min_cost_paths], min_cost_paths)
        if (is_prunable := is_mask[steps.values[positions[best]]]).any():
            best = best[_prune_paths(positions[best], costs[best], is_prunable)]
        history.append(
            (positions[best], symbols[best].astype(np.uint32), paths[sources[best]])
        )
        paths = np.flatnonzero(~is_end[positions[best]])
        positions = positions[best[paths]] + 1
        states = states[best[paths]]
        costs = costs[best[paths]]
        if len(history) >= max_history or not len(positions):
            history = _trace_back(history, paths, is_end, decoded)
            max_history = 2 * len(history) + _STEPS_AT_ONCE


def viterbi(
    segments: Ragged,
    model: CharacterModel,
    are_bare: bool = False,
    stretch: int = _STRETCH,
) -> Ragged:
    """Decode each row of code points to its most likely plain text, with a space after every word.

    Only the cheapest path per state and position is kept, with ties going to the first. The only other pruning is the
    ``PATHS_PER_STAR`` beam. Rows are never truncated; history is freed for steps on which all paths have converged.
    """
    lattices = _build_lattices(segments, model.alphabet, are_bare)
    (bounds, states), steps = _chunk_lattices(lattices, stretch), lattices.steps
    is_end = np.zeros(len(steps.values), bool)
    decoded = np.zeros(len(steps.values), np.uint32)
    is_end[bounds[1:] - 1] = True
    # A batch takes as many steps as its longest chunk, so group chunks of similar length.
    order = np.argsort(np.diff(bounds), kind="stable")
    workloads = Ragged(
        1 + PATHS_PER_STAR * lattices.is_mask[steps.values], bounds
    ).sums()
    for batch in np.split(
        order,
        np.flatnonzero(np.diff(np.cumsum(workloads[order]) // _CHARACTERS_AT_ONCE)) + 1,
    ):
        _viterbi_search(lattices, model, bounds[batch], states[batch], is_end, decoded)
    return steps.holding(decoded).where(decoded != _NOTHING)


def _is_plausible_text(restored: Ragged, model: CharacterModel) -> np.ndarray:
    """Check that each row has at least three letters and is more likely than random look-alikes of the same length."""
    symbols = restored.values.astype(np.uint64)
    excess_costs = model.costs(_context_states(symbols), symbols) - np.log(
        len(LOOK_ALIKES)
    )
    return (restored.holding(excess_costs).sums() < 0) & (
        restored.holding(symbols != _BREAK).sums() >= 3
    )


def _restore_segments(segments: Ragged, model: CharacterModel) -> Ragged:
    """Restore rows of UTF-8 bytes to plain words, each followed by a space. Unambiguous rows skip the search."""
    trimmed = pc.utf8_trim(
        pc.utf8_lower(segments.to_strings()), _PUNCTUATION
    ).dictionary_encode()
    observed = Ragged.of_characters(trimmed.dictionary)
    is_letter = map_code_points(observed.values, is_letter_or_mark)[0] > 0
    is_repeat = (observed.values == np.roll(observed.values, 1)) & (
        observed.positions > 0
    )
    n_letters, n_ambiguous, n_runs = (
        observed.holding(mask).sums()
        for mask in (is_letter, ~is_letter | is_repeat, ~is_repeat)
    )
    letterless = np.flatnonzero((n_letters == 0) & (n_runs > 1))
    is_all_look_alikes, is_number = (
        pc.match_substring_regex(trimmed.dictionary.take(letterless), pattern).to_numpy(
            zero_copy_only=False
        )
        for pattern in (_LOOK_ALIKES_ALONE, _NUMBER)
    )
    letterless, ambiguous = letterless[is_all_look_alikes & ~is_number], np.flatnonzero(
        (n_ambiguous > 0) & (n_letters > 0)
    )

    padded = observed.padded(_BREAK, 0, 1)
    decoded_letterless = viterbi(observed.take(letterless), model, are_bare=True)
    restored = padded.where(np.repeat(observed.lengths > 0, padded.lengths))
    restored = restored.followed_by(decoded_letterless).followed_by(
        viterbi(observed.take(ambiguous), model)
    )
    rows = np.arange(len(observed))
    plausible = np.flatnonzero(_is_plausible_text(decoded_letterless, model))
    rows[letterless[plausible]], rows[ambiguous] = len(observed) + plausible, len(
        observed
    ) + len(letterless) + np.arange(len(ambiguous))
    return Ragged.of_bytes(restored.to_strings()).take(rows[trimmed.indices.to_numpy()])


def _token_boundary_features(tokens: Ragged) -> Ragged:
    """Return each token's prefix, suffix and their letter count, in two variants. Multi-digit numbers get zeros.

    The suffix is the state after the token, and the prefix packs its leading letters, the first in the lowest bits.
    The second variant uses each look-alike's alternative letter and collapses repeated letters.
    """
    observed = Ragged.of_characters(pc.utf8_lower(tokens.to_strings()))
    mappers = [
        lambda character, index=index: ord(LOOK_ALIKES.get(character, "\0")[index])
        for index in (0, -1)
    ]
    is_letter, is_digit, *variants = map_code_points(
        observed.values, is_letter_or_mark, str.isdigit, *mappers
    )
    is_number = (observed.holding(is_letter > 0).sums() == 0) & (
        observed.holding(is_digit > 0).sums() > 1
    )
    features = np.zeros((len(tokens), 2, 3), np.uint64)
    for variant, replacements in enumerate(variants):
        normalized = np.where(is_letter, observed.values, replacements).astype(
            np.uint64
        )
        is_repeat = (
            (normalized == np.roll(normalized, 1))
            & (observed.positions > 0)
            & bool(variant)
        )
        letters = observed.holding(normalized & 0xFFFF).where(
            (normalized > 0) & ~is_repeat
        )
        prefixes, suffixes, sizes = features[:, variant].T
        for offset in range(_CONTEXT_LENGTH):
            rows = np.flatnonzero((letters.lengths > offset) & ~is_number)
            prefixes[rows] |= (
                letters.values[letters.bounds[rows] + offset] << 16 * offset
            )
            suffixes[rows] |= (
                letters.values[letters.bounds[rows + 1] - 1 - offset] << 16 * offset
            )
            sizes[rows] += 1
    return Ragged(features.ravel(), np.arange(len(tokens) + 1) * 6)


def _find_mergeable_pairs(
    suffixes: np.ndarray, prefixes: np.ndarray, model: CharacterModel
) -> np.ndarray:
    """Return the indices of token pairs that are more likely one word with a spurious space than two words."""
    (suffix_ids, unique_suffixes), (prefix_ids, unique_prefixes) = pd.factorize(
        suffixes
    ), pd.factorize(prefixes)
    prefix_costs = np.zeros(len(unique_prefixes))
    states = np.zeros(len(unique_prefixes), np.uint64)
    for offset in range(_CONTEXT_LENGTH):
        symbols = unique_prefixes >> 16 * offset & 0xFFFF
        prefix_costs += model.costs(states, symbols) * (symbols != _NOTHING)
        states = states << 16 | symbols
    gains = (
        model.costs(unique_suffixes, np.full_like(unique_suffixes, _BREAK))[suffix_ids]
        + prefix_costs[prefix_ids]
        - SPLIT_COST
    )
    # Gibberish is unlikely either way, so the merged letters must also be more likely than random letters.
    gains = np.minimum(gains, -_CONTEXT_LENGTH * np.log(_BASELINE_PROBABILITY))
    pairs = np.flatnonzero(gains > 0)
    states = suffixes.copy()
    for offset in range(_CONTEXT_LENGTH):
        symbols = prefixes[pairs] >> 16 * offset & 0xFFFF
        gains[pairs] -= model.costs(states[pairs], symbols) * (symbols != _NOTHING)
        states[pairs] = states[pairs] << 16 | symbols
        pairs = pairs[gains[pairs] > 0]
    return pairs


def _link_fragments(
    features: np.ndarray,
    is_continuation: np.ndarray,
    gaps: np.ndarray,
    model: CharacterModel,
) -> None:
    """Set ``is_continuation`` in place for the tokens after ``gaps`` that the model merges with the preceding token.

    Merged tokens are treated as one and checked against their neighbours again until no more merges occur.
    """

    def get_context(gaps: np.ndarray, variant: int, is_left: bool) -> np.ndarray:
        letters = features[:, variant, int(is_left)]
        sizes = features[:, variant, 2]
        positions = gaps - is_left
        context = letters[positions]
        n_letters = sizes[positions]
        rows = np.arange(len(gaps))
        while len(
            rows := rows[
                (n_letters[rows] < _CONTEXT_LENGTH)
                & is_continuation[positions[rows] + (not is_left)]
            ]
        ):
            positions[rows] += -1 if is_left else 1
            context[rows] |= letters[positions[rows]] << 16 * n_letters[rows]
            n_letters[rows] += sizes[positions[rows]]
        if not is_left:
            short_rows = np.flatnonzero((n_letters > 0) & (n_letters < _CONTEXT_LENGTH))
            context[short_rows] |= np.uint64(_BREAK) << 16 * n_letters[short_rows]
        return context

    is_gap = np.zeros(len(is_continuation), bool)
    is_gap[gaps] = True
    while len(gaps):
        suffixes, prefixes = (
            np.stack([get_context(gaps, variant, is_left) for variant in (0, 1)])
            for is_left in (True, False)
        )
        is_candidate = (suffixes > 0) & (prefixes > 0)
        is_candidate[1] &= (suffixes[1] != suffixes[0]) | (prefixes[1] != prefixes[0])
        candidates = np.flatnonzero(is_candidate)
        merged = gaps[
            candidates[
                _find_mergeable_pairs(
                    suffixes.ravel()[candidates], prefixes.ravel()[candidates], model
                )
            ]
            % len(gaps)
        ]
        is_continuation[merged] = True
        breaks = np.flatnonzero(~is_continuation)
        next_breaks = np.searchsorted(breaks, merged)
        gaps = breaks[np.union1d(next_breaks - 1, next_breaks)]
        gaps = gaps[is_gap[gaps]]


def make_text_restorer(model: CharacterModel) -> Callable[[pa.Array], pa.Array]:
    """Return a function that deobfuscates a batch of texts.

    Consecutive single characters share one lattice, as do tokens of any length that are more likely to be one word.
    """
    get_boundary_features = remembering(_token_boundary_features, most_bytes=2**21)
    restore_segments = remembering(lambda segments: _restore_segments(segments, model))
    is_char_start = np.array(
        [chr(byte).isalnum() if byte < 0x80 else byte >= 0xC0 for byte in range(256)]
    )
    is_look_alike = np.array([chr(byte) in LOOK_ALIKES for byte in range(256)])

    def restore(texts: pa.Array) -> pa.Array:
        words = Words.between_spaces(texts)
        data = words.texts.values
        is_single_char = (
            Ragged(is_char_start[data], np.append(words.starts, len(data))).sums() <= 1
        )
        is_single_char &= (words.ends - words.starts < 3) | ~is_look_alike[
            data[words.starts]
        ]
        is_continuation = np.append(is_single_char & np.roll(is_single_char, 1), False)
        is_continuation[words.bounds] = False
        gaps = np.flatnonzero(
            ~is_continuation[:-1] & (words.per_text(words.starts).positions > 0)
        )
        _link_fragments(
            get_boundary_features(words.spellings()).values.reshape(-1, 2, 3),
            is_continuation,
            gaps,
            model,
        )
        first_tokens = np.flatnonzero(~is_continuation[:-1])
        last_tokens = np.flatnonzero(~is_continuation[1:])
        segments = Ragged.of_spans(
            data,
            words.starts[first_tokens],
            words.ends[last_tokens] - words.starts[first_tokens],
        )
        restored = restore_segments(segments).joined(
            np.searchsorted(first_tokens, words.bounds)
        )
        return pc.ascii_rtrim(restored.to_strings(), " ")

    return restore


def restore_texts(
    docs: DataFrame, model: CharacterModel, output: str = "restored"
) -> DataFrame:
    """Add an ``output`` column with the deobfuscated text as lowercase words separated by single spaces.

    Numbers are left unchanged, as are other tokens without letters unless they decode to plausible words. Null text
    is treated as empty, and long texts are not truncated.
    """
    restore = cache_per_worker(docs.sparkSession, lambda: make_text_restorer(model))

    def deobfuscate(texts: pa.Array) -> dict:
        return {"text": restore(texts)}

    return docs.withColumn(
        output, make_text_udf(deobfuscate, "text string")(valid_text())["text"]
    )
