"""Exact token counts for a byte-level BPE tokenizer, using two deterministic transducers.

The *pre-tokenizer* implements the tokenizer's regular expression. Each chunk of text defines a
state-to-state map, and these maps compose, so a parallel prefix scan gives the state at every
character without a sequential pass. Its transitions emit the boundaries between pieces.

The *merger* implements the BPE merge rules. Its state is the suffix of a piece whose tokenization
later bytes could still change, and each transition emits the number of tokens it finalises. The
state resets at each boundary, so pieces are independent and their counts are combined with a prefix
sum. There are far too many states to enumerate, so transitions are compiled lazily.
"""

from __future__ import annotations

import json
import re
import sys
from enum import IntEnum
from functools import lru_cache
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from hirelens.llm.batches import apply_text_udf, cache_per_worker, text_bytes

# Character classes. The first five are letters: four used in contractions, then all the others.
Kind = IntEnum(
    "Kind", "STMD RV E L LETTER DIGIT APOSTROPHE SIGN SPACE BLANK END", start=0
)
# Contents of the current piece so far. A whitespace run is named after its last character.
State = IntEnum(
    "State",
    "NOTHING LETTERS DIGITS SIGNS SPACE BLANK RUN_TO_SPACE RUN_TO_BLANK QUOTE QUOTE_RV QUOTE_L",
    start=0,
)
CUT_HERE, CUT_ONE_BACK = 1, 2

_CHARS_BY_KIND = {
    Kind.STMD: "stmd",
    Kind.RV: "rv",
    Kind.E: "e",
    Kind.L: "l",
    Kind.APOSTROPHE: "'",
    Kind.SPACE: " ",
}
_RUN_STATE_BY_KIND = {
    Kind.DIGIT: State.DIGITS,
    Kind.SIGN: State.SIGNS,
    Kind.APOSTROPHE: State.SIGNS,
}
_UNKNOWN = 255
_END_SENTINEL = "\0"
_PENDING, _AT_CUT = 256, 257
_PIECE_CACHE_SIZE = 1 << 18
# Splitting at a space after a visible ASCII character is safe: every state leads to the same one.
_SECTION = re.compile(rb".{1,1048576}.*?(?:(?<=[!-~])(?= )|\Z)", re.DOTALL)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, using a ``tokenizers`` JSON file.

    No special tokens are added, but each one found in the text counts as one token, matching the
    library. Null text is treated as empty, and invalid UTF-8 as replacement characters. The file
    is read on the driver.
    """
    definition = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    get_counter = cache_per_worker(
        docs.sparkSession, TokenCounter, *parse_bpe_definition(definition)
    )
    n_tokens = apply_text_udf(
        lambda texts: pa.array(get_counter().count(texts.to_pylist())), "bigint"
    )
    n_bytes = F.octet_length(text_bytes()).cast("long")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))


def parse_bpe_definition(
    definition: dict,
) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """Return the ordered merges and the special tokens of a plain byte-level BPE tokenizer."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token.get(flag)
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers can be compiled")

    # The file encodes visible Latin-1 bytes as themselves and the rest, in order, from U+0100 up.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(side.translate(byte_decoder).encode("latin-1") for side in pair)
        for pair in pairs
    ]
    return merges, [token["content"] for token in added_tokens]


class TokenCounter:
    """Counts tokens by running the pre-tokenizer and then the BPE merger."""

    def __init__(
        self, merges: list[tuple[bytes, bytes]], special_tokens: list[str]
    ) -> None:
        self._splitter = PreTokenizer()
        self._tokens_of = lru_cache(_PIECE_CACHE_SIZE)(BpeMerger(merges).count)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Count tokens per text. A single-text batch may be huge, so it is split into sections."""
        if len(texts) > 1:
            return self._count_together(texts)
        section_counts = (
            self._count_together([section[0]])
            for section in _SECTION.finditer(texts[0])
        )
        return sum(section_counts, np.zeros(1, np.int64))

    def _count_together(self, texts: list[bytes]) -> np.ndarray:
        split_texts = [
            self._special.split(text.decode(errors="replace")) for text in texts
        ]
        pieces, sentinel_indices = self._splitter.split(
            [part for parts in split_texts for part in parts]
        )
        encoded = pieces.dictionary_encode()
        piece_counts = np.fromiter(
            map(self._tokens_of, encoded.dictionary.to_pylist()), np.int64
        )
        running_totals = np.cumsum(piece_counts[encoded.indices.to_numpy()])
        last_parts = np.cumsum([len(parts) for parts in split_texts]) - 1
        # Each sentinel counts as one token. It replaces a special token, except at the end of a text.
        return np.diff(running_totals[sentinel_indices[last_parts]], prepend=0) - 1


class PreTokenizer:
    """Splits text like ``'s|'t|'re|'ve|'m|'ll|'d| ?letters| ?digits| ?symbols|\\s+(?!\\S)|\\s+``."""

    def __init__(self) -> None:
        transitions = np.array(
            [[_transition(state, kind) for state in State] for kind in Kind], np.uint8
        )
        self._cuts = transitions[..., 1]

        # Chunks of any length produce only a few distinct state maps, so each map gets an id.
        char_maps = [tuple(targets) for targets in transitions[..., 0].tolist()]
        state_maps = list(dict.fromkeys(char_maps))
        for first in state_maps:
            state_maps += {
                _compose_transitions(first, char_map) for char_map in char_maps
            }.difference(state_maps)
        map_ids = {state_map: i for i, state_map in enumerate(state_maps)}
        self._map_of = np.array([map_ids[char_map] for char_map in char_maps], np.uint8)
        self._composed = np.array(
            [
                [map_ids[_compose_transitions(first, second)] for second in state_maps]
                for first in state_maps
            ],
            np.uint8,
        )
        self._reached = np.array(state_maps, np.uint8)[:, State.NOTHING]

        self._kinds = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)
        for kind, characters in _CHARS_BY_KIND.items():
            self._kinds[list(map(ord, characters))] = kind

    def split(self, parts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return all pieces, with an end sentinel after each part, and the sentinels' indices."""
        text = _END_SENTINEL.join([*parts, ""])
        sentinel_positions = np.cumsum([len(part) + 1 for part in parts]) - 1
        kinds = self._kinds_of(np.frombuffer(text.encode("utf-32-le"), "<u4"))
        kinds[sentinel_positions] = Kind.END

        # The last sentinel resets to the start state, so rolling gives each character's prior state.
        boundary_flags = self._cuts[
            kinds, np.roll(self._reached[self._scan(self._map_of[kinds])], 1)
        ]
        starts = np.flatnonzero(
            boundary_flags & CUT_HERE | np.roll(boundary_flags & CUT_ONE_BACK, -1)
        )

        data = np.frombuffer(text.encode(), np.uint8)
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        offsets = np.append(char_offsets[starts], len(data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        return pieces, np.searchsorted(starts, sentinel_positions)

    def _scan(self, map_ids: np.ndarray) -> np.ndarray:
        """Compose state maps with an inclusive prefix scan (Ladner and Fischer, 1980)."""
        if len(map_ids) < 2:
            return map_ids
        pair_scan = self._scan(self._composed[map_ids[:-1:2], map_ids[1::2]])
        scanned = map_ids.copy()
        scanned[1::2] = pair_scan
        scanned[2::2] = self._composed[
            pair_scan[: (len(map_ids) - 1) // 2], map_ids[2::2]
        ]
        return scanned

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing the library for unseen ones to match its Unicode version."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        probes = {"a": Kind.LETTER, "1": Kind.DIGIT, "!": Kind.SIGN}
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNKNOWN]
        ).tolist():
            matches = (
                kind
                for probe, kind in probes.items()
                if len(pre_tokenize(probe + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, Kind.BLANK)
        return self._kinds[code_points]


def _transition(state: State, kind: Kind) -> tuple[State, int]:
    """Return the pre-tokenizer's next state and boundary flags for a character class."""
    run_state = State.LETTERS if kind <= Kind.LETTER else _RUN_STATE_BY_KIND.get(kind)
    if state == run_state:
        return state, 0

    if state in (State.QUOTE_RV, State.QUOTE_L):
        if kind == (Kind.E if state == State.QUOTE_RV else Kind.L):
            return State.NOTHING, 0
        next_state, boundary_flags = _transition(State.LETTERS, kind)
        return next_state, boundary_flags | CUT_ONE_BACK
    if state == State.QUOTE:
        contractions = {
            Kind.STMD: State.NOTHING,
            Kind.RV: State.QUOTE_RV,
            Kind.L: State.QUOTE_L,
        }
        return (
            (contractions[kind], 0)
            if kind in contractions
            else _transition(State.SIGNS, kind)
        )

    if state in (State.SPACE, State.BLANK, State.RUN_TO_SPACE, State.RUN_TO_BLANK):
        if kind in (Kind.SPACE, Kind.BLANK):
            return State.RUN_TO_SPACE if kind == Kind.SPACE else State.RUN_TO_BLANK, 0
        if state in (State.RUN_TO_SPACE, State.RUN_TO_BLANK) and kind != Kind.END:
            last_char_state = (
                State.SPACE if state == State.RUN_TO_SPACE else State.BLANK
            )
            next_state, boundary_flags = _transition(last_char_state, kind)
            return next_state, boundary_flags | CUT_ONE_BACK
        if state == State.SPACE and kind != Kind.END:
            return run_state, 0

    initial_states = {
        Kind.APOSTROPHE: State.QUOTE,
        Kind.SPACE: State.SPACE,
        Kind.BLANK: State.BLANK,
        Kind.END: State.NOTHING,
    }
    return initial_states.get(kind, run_state), CUT_HERE


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


class BpeMerger:
    """Counts a piece's tokens byte by byte. Caches are cleared on reaching ``most_states`` entries."""

    def __init__(
        self, merges: list[tuple[bytes, bytes]], most_states: int = 1 << 18
    ) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = [left + right for left, right in merges]
        self._unfinished = {
            token[:length] for token in tokens for length in range(1, len(token))
        }
        self._most_states = most_states
        self._states: dict[bytes, dict] = {}
        self._tokenized: dict[bytes, tuple[int, ...]] = {}

    def count(self, piece: bytes) -> int:
        state, total = self._state(b""), 0
        for byte in piece:
            state, emitted = state.get(byte) or self._compile(state, byte)
            total += emitted
        return total + state[_AT_CUT]

    def _state(self, pending: bytes) -> dict:
        """Get or create a state: transitions by byte, pending bytes and token count at a boundary."""
        if pending not in self._states:
            self._states[pending] = {
                _PENDING: pending,
                _AT_CUT: len(self._token_ends(pending)),
            }
        return self._states[pending]

    def _compile(self, state: dict, byte: int) -> tuple[dict, int]:
        """Compile and cache a transition, returning the next state and the emitted token count.

        Whatever bytes follow, a token ends either here or where an incomplete token starts, and the
        text before that boundary is tokenized as it would be on its own. The common prefix of these
        candidate tokenizations is therefore final.
        """
        if len(self._states) >= self._most_states:
            self._states.clear()
        text = state[_PENDING] + bytes([byte])
        candidate_ends = [i for i in range(len(text)) if text[i:] in self._unfinished]
        final_ends = commonprefix(
            [self._token_ends(text[:end]) for end in [*candidate_ends, len(text)]]
        )
        state[byte] = self._state(text[max(final_ends, default=0) :]), len(final_ends)
        return state[byte]

    def _token_ends(self, text: bytes) -> tuple[int, ...]:
        """Return the token end offsets of a short text by applying merges in rank order."""
        if (cached := self._tokenized.get(text)) is not None:
            return cached
        no_merge_rank = len(self._ranks)
        get_rank = self._ranks.get
        tokens = [text[i : i + 1] for i in range(len(text))]
        ends = list(range(1, len(text) + 1))
        ranks = [get_rank(pair, no_merge_rank) for pair in zip(tokens, tokens[1:])]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            i = ranks.index(min_rank)
            tokens[i] += tokens.pop(i + 1)
            del ranks[i], ends[i]
            if i:
                ranks[i - 1] = get_rank((tokens[i - 1], tokens[i]), no_merge_rank)
            if i < len(ranks):
                ranks[i] = get_rank((tokens[i], tokens[i + 1]), no_merge_rank)
        if len(self._tokenized) >= self._most_states:
            self._tokenized.clear()
        self._tokenized[text] = tuple(ends)
        return self._tokenized[text]
