"""Streaming byte-level BPE encoder and decoder that run in constant memory."""

from __future__ import annotations

import codecs
import json
import re
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa

from tillhouse.llm.bpe_merges import MergeList
from tillhouse.llm.tasks import lengths_to_offsets, pack, unpack
from tillhouse.llm.words import code_points

# Document delimiter within a stream. It is a lone surrogate, so it never occurs in decoded text.
END_OF_DOCUMENT = "\ud800"

_OTHER, _LETTER, _NUMBER, _SPACE, _SPECIAL = range(5)
# Contraction suffixes that the byte-level pre-tokenizer splits off.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")


class Vocabulary:
    """A byte-level BPE vocabulary loaded from a `tokenizers` JSON file. Other tokenizer types are rejected."""

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        token_to_id = config["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        )
        self.merges = MergeList(
            [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in pairs],
            [token_to_id[char] for char in alphabet],
        )

        char_to_byte = str.maketrans(alphabet, bytes(range(256)).decode("latin-1"))
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1", "replace")
            for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self.token_bytes = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        )

        self.end_id = len(self.token_bytes)
        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.specials[END_OF_DOCUMENT] = self.end_id
        self.special_pattern = re.compile(
            "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
        )
        self.classes = _build_character_classes()


class Encoder:
    """Incrementally encodes text chunks of any size, producing the same token IDs as encoding the full text.

    Finding the start of a piece (a word, a number, or a run of punctuation or whitespace) needs a few characters of
    lookahead. A token is stable once its piece has ended or at least `MergeList.lookahead` bytes follow it. Stable
    tokens are emitted immediately, so only those lookahead characters and bytes, plus one token, are buffered between
    calls, regardless of piece length.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._margin = max(map(len, vocabulary.specials)) + 3
        self._undecided, self._unstable = "", b""

    @property
    def held(self) -> int:
        """The number of characters and bytes buffered until more input arrives."""
        return len(self._undecided) + len(self._unstable)

    def feed(self, text: str, final: bool = False) -> np.ndarray:
        """Encode a chunk and return the newly stable tokens. If `final` is set, flush all remaining tokens."""
        text = self._undecided + text
        buffered = self._unstable
        is_start, special_tokens = self._piece_beginnings(
            text, continues_piece=bool(buffered)
        )
        cutoff = len(text) if final else max(len(text) - self._margin, 0)
        # Special tokens and contractions cannot be matched once split, so fully buffer a piece that has just started.
        lookback = range(cutoff, max(cutoff - self._margin, -1), -1)
        cutoff = next((pos for pos in lookback if is_start[pos]), cutoff)

        data = np.frombuffer(
            buffered + text[:cutoff].encode(errors="surrogatepass"), np.uint8
        )
        starts = np.flatnonzero(data[len(buffered) :] & 0xC0 != 0x80)[
            is_start[:cutoff]
        ] + len(buffered)
        offsets = np.concatenate(
            [np.zeros(min(len(buffered), 1), np.int64), starts, [len(data)]]
        )
        tokens = self._merged(data, offsets, special_tokens)

        stable_count, unstable_bytes = len(tokens), 0
        if len(data) and not is_start[cutoff]:
            min_buffer_bytes = min(
                max(self._vocabulary.merges.lookahead, 1), offsets[-1] - offsets[-2]
            )
            while unstable_bytes < min_buffer_bytes:
                stable_count -= 1
                unstable_bytes += len(
                    self._vocabulary.token_bytes[tokens[stable_count]].as_py()
                )
        self._undecided, self._unstable = (
            text[cutoff:],
            data[len(data) - unstable_bytes :].tobytes(),
        )
        return tokens[:stable_count]

    def _piece_beginnings(
        self, text: str, continues_piece: bool
    ) -> tuple[np.ndarray, set[str]]:
        """Return a mask of piece starts (one entry per character, plus the end) and the special tokens found.

        A piece is a run of characters of the same class. The last whitespace character before a word is split from
        its run, and becomes the word's prefix if it is a plain space.
        """
        codepoints = code_points(text)
        classes = self._vocabulary.classes.take(codepoints)
        special_matches = list(self._vocabulary.special_pattern.finditer(text))
        for match in special_matches:
            classes[match.start() : match.end()] = _SPECIAL

        is_start = np.ones(len(text) + 1, bool)
        is_start[1:-1] = classes[1:] != classes[:-1]
        is_last_space = (classes[:-1] == _SPACE) & (classes[1:] < _SPACE)
        is_start[:-2] |= is_last_space
        is_start[1:-1] &= ~(is_last_space & (codepoints[:-1] == ord(" ")))
        is_start[0] = not continues_piece
        for match in special_matches:
            is_start[match.start()] = True
        for start, end in map(re.Match.span, _CONTRACTION.finditer(text)):
            if is_start[start] and _SPECIAL not in classes[start:end]:
                is_start[start + 1], is_start[end] = False, True
        return is_start, {match[0] for match in special_matches}

    def _merged(
        self, data: np.ndarray, offsets: np.ndarray, special_tokens: set[str]
    ) -> np.ndarray:
        """Return the token IDs of consecutive pieces, deduplicating the pieces so each is merged only once."""
        pieces = pack(data, offsets).dictionary_encode()
        distinct_data, distinct_offsets = unpack(pieces.dictionary, np.uint8)
        tokens = self._vocabulary.merges.apply(distinct_data, distinct_offsets)
        for special_token in special_tokens:
            if (
                piece_idx := pieces.dictionary.index(
                    special_token.encode(errors="surrogatepass")
                ).as_py()
            ) >= 0:
                start, end = distinct_offsets[piece_idx : piece_idx + 2]
                tokens[start], tokens[start + 1 : end] = (
                    self._vocabulary.specials[special_token],
                    -1,
                )
        tokens_by_piece = pa.ListArray.from_arrays(
            lengths_to_offsets(tokens >= 0)[distinct_offsets], tokens[tokens >= 0]
        )
        return tokens_by_piece.take(pieces.indices).flatten().to_numpy()


class Decoder:
    """Incrementally decodes token IDs to text, in chunks of any size.

    A token may end in the middle of a character. The UTF-8 decoder then buffers up to three bytes until the character
    is complete; invalid byte sequences become U+FFFD. Out-of-vocabulary IDs are skipped.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._token_bytes = vocabulary.token_bytes
        self._characters = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        """Decode a chunk and return the completed characters. If `final` is set, flush and reset for a new text."""
        data, _ = unpack(
            self._token_bytes.take(ids[(ids >= 0) & (ids < len(self._token_bytes))]),
            np.uint8,
        )
        return self._characters.decode(data.tobytes(), final)


def _build_byte_alphabet() -> str:
    """Map each byte to its vocabulary file character: itself if printable, otherwise the next unused from U+0100."""
    substitutes = map(chr, range(256, 512))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


def _build_character_classes() -> np.ndarray:
    """Classify every code point using the `tokenizers` library's Unicode version, which may differ from Python's."""
    from tokenizers import Regex, normalizers

    all_codepoints = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = all_codepoints.tobytes().decode("utf-32-le", "ignore")
    classes = np.full(len(all_codepoints), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        classes[
            code_points(
                normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
                    characters
                )
            )
        ] = char_class
    return classes


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported_options += (
        token[option]
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    )
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only byte-level BPE without normalisation, prefixes or dropout is supported."
        )
