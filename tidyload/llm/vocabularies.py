"""Tokenizer files of three libraries, read into a merge table and a way to spell text in symbols.

Each kind of vocabulary counts the tokens of pieces, which are texts cut before their spaces.
"""

import base64
import json
import re
from abc import ABC, abstractmethod
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from tidyload.llm.merging import MergeTable
from tidyload.llm.words import lengths_to_offsets, sum_segments

# How byte-level BPEs usually split a text. A rank file does not say.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# What stands for a space in a SentencePiece model.
_SPACE_MARKER = "\u2581"

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class Vocabulary(ABC):
    """What a task needs of a tokenizer file."""

    def prepare(self, texts: pa.Array) -> pa.Array:
        """The texts as they are to be cut into pieces."""
        return texts

    @abstractmethod
    def count(self, pieces: list[str]) -> np.ndarray:
        """The number of tokens in each piece."""


def read_vocabulary(path: Path, split_pattern: str = BYTE_LEVEL_PATTERN) -> Vocabulary:
    """Read a file by its suffix. One whose tokens would be miscounted raises a ``ValueError``."""
    match path.suffix:
        case ".json":
            return _HuggingFaceVocabulary(path)
        case ".tiktoken":
            return _TiktokenVocabulary(path, split_pattern)
        case ".model":
            return _SentencePieceVocabulary(path)
    raise ValueError(f"{path.name} is no .json, .tiktoken or .model file")


class _HuggingFaceVocabulary(Vocabulary):
    """A ``tokenizers`` file, whose own normalizer and pre-tokenizer make the pre-tokens."""

    def __init__(self, path: Path) -> None:
        tokenizer = Tokenizer.from_str(path.read_text(encoding="utf-8"))
        description = json.loads(tokenizer.to_str())
        _check_supported(tokenizer, description)
        model = description["model"]
        vocabulary = description["model"]["vocab"]
        merges = [
            [vocabulary[part] for part in (a, b, a + b)] for a, b in model["merges"]
        ]
        self._merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3))
        self._inner_symbols = _build_symbol_table(vocabulary, "")
        self._final_symbols = _build_symbol_table(
            vocabulary, model["end_of_word_suffix"] or ""
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        specials = sorted(
            (token["content"] for token in description["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(specials))) or "(?!)"
        )

    def count(self, pieces: list[str]) -> np.ndarray:
        pre_tokens, offsets, n_specials = [], [0], []
        for piece in pieces:
            parts = self._special.split(piece)
            for part in parts:
                normal = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                pre_tokens += [
                    token for token, _ in self._pre_tokenizer.pre_tokenize_str(normal)
                ]
            offsets.append(len(pre_tokens))
            n_specials.append(len(parts) - 1)
        return (
            sum_segments(self._count_pre_tokens(pre_tokens), np.array(offsets))
            + n_specials
        )

    def _count_pre_tokens(self, pre_tokens: list[str]) -> np.ndarray:
        points = _to_code_points(pre_tokens)
        offsets = lengths_to_offsets(_get_lengths(pre_tokens))
        last = offsets[1:] - 1
        symbols = self._inner_symbols.take(points, mode="clip")
        symbols[last] = self._final_symbols.take(points[last], mode="clip")
        in_vocabulary = symbols >= 0
        return self._merges.count_symbols(
            symbols[in_vocabulary], sum_segments(in_vocabulary, offsets)
        )


class _TiktokenVocabulary(Vocabulary):
    """A ``tiktoken`` file: a line for each token, with its bytes in Base64 and its rank."""

    def __init__(self, path: Path, split_pattern: str) -> None:
        lines = sorted(
            map(bytes.split, path.read_bytes().splitlines()), key=lambda x: int(x[1])
        )
        ranked = [base64.b64decode(token) for token, _ in lines]
        merged = [token for token in ranked if len(token) > 1]
        self._merges = MergeTable.of_tokens(
            [bytes([byte]) for byte in range(256)] + merged
        )
        self._pre_tokenizer = Split(Regex(split_pattern), "removed", invert=True)
        if len(self._pre_tokenizer.pre_tokenize_str("a b")) < 2:
            raise ValueError("the pattern must split at spaces")
        if (self._count_pre_tokens(merged) > 1).any():
            raise ValueError(
                "every token must come about by merging tokens of lower rank"
            )

    def count(self, pieces: list[str]) -> np.ndarray:
        split = list(map(self._pre_tokenizer.pre_tokenize_str, pieces))
        counts = self._count_pre_tokens(
            [token.encode() for own in split for token, _ in own]
        )
        return sum_segments(counts, lengths_to_offsets(_get_lengths(split)))

    def _count_pre_tokens(self, pre_tokens: list[bytes]) -> np.ndarray:
        symbols = np.frombuffer(b"".join(pre_tokens), np.uint8).astype(np.int64)
        return self._merges.count_symbols(symbols, _get_lengths(pre_tokens))


class _SentencePieceVocabulary(Vocabulary):
    """A ``sentencepiece`` BPE that alters no text and spells unknown characters in bytes."""

    def __init__(self, path: Path) -> None:
        model = SentencePieceProcessor(model_proto=path.read_bytes())
        scores = {
            model.id_to_piece(n).replace(_SPACE_MARKER, " "): model.get_score(n)
            for n in range(len(model))
            if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n))
        }

        def rank(token: str) -> tuple:
            # Runs of spaces tie. Doubling them first gives as many tokens in far fewer steps.
            return len(token) > 1, -scores[token], len(token).bit_count(), len(token)

        tokens = sorted(scores, key=rank)
        self._merges = MergeTable.of_tokens(tokens)
        self._symbols = _build_symbol_table(
            {token: n for n, token in enumerate(tokens)}, ""
        )
        self._byte_symbol = len(tokens)
        self._prefix = " " if model.normalize("a") == f"{_SPACE_MARKER}a" else ""

        probes = [f"\n{token}" for token in tokens] + [
            " " * length for length in range(200)
        ]
        probes.append(" A  \ufb01\t\U0010ffff\U0010ffff ")
        counts = self.count(self.prepare(pa.array(probes)).to_pylist())
        if counts.tolist() != list(map(len, model.encode(probes, num_threads=1))):
            raise ValueError(
                "the model must be a BPE with byte fallback and no normalization"
            )

    def prepare(self, texts: pa.Array) -> pa.Array:
        spaced = pc.replace_substring(texts, _SPACE_MARKER, " ")
        prefixed = pc.utf8_replace_slice(spaced, 0, 0, self._prefix)
        return pc.if_else(pc.equal(texts, ""), texts, prefixed)

    def count(self, pieces: list[str]) -> np.ndarray:
        points = _to_code_points(pieces)
        symbols = self._symbols.take(points, mode="clip")
        n_bytes = 1 + np.searchsorted([0x80, 0x800, 0x10000], points, side="right")
        widths = np.where(symbols < 0, n_bytes, 1)
        spelled = np.where(symbols < 0, self._byte_symbol, symbols).repeat(widths)
        return self._merges.count_symbols(
            spelled, sum_segments(widths, lengths_to_offsets(_get_lengths(pieces)))
        )


def _check_supported(tokenizer: Tokenizer, description: dict) -> None:
    model = description["model"]
    if model["type"] != "BPE" or any(
        model.get(name) for name in _UNSUPPORTED_MODEL_OPTIONS
    ):
        raise ValueError(
            f"the model must be a BPE without any of {_UNSUPPORTED_MODEL_OPTIONS}"
        )
    if (
        not tokenizer.pre_tokenizer
        or len(tokenizer.pre_tokenizer.pre_tokenize_str("a b")) < 2
    ):
        raise ValueError("the pre-tokenizer must split at spaces")
    for token in description["added_tokens"]:
        is_normalized = token["normalized"] and tokenizer.normalizer
        has_options = any(token[name] for name in _UNSUPPORTED_TOKEN_OPTIONS)
        if is_normalized or has_options or " " in token["content"]:
            raise ValueError(
                f"{token['content']!r} must match literally and hold no space"
            )


def _build_symbol_table(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """The symbol of each code point when ``suffix`` follows it, or -1, as in the last place."""
    symbols = {
        ord(token[0]): symbol
        for token, symbol in vocabulary.items()
        if token[1:] == suffix
    }
    table = np.full(max(symbols) + 2, -1)
    table[list(symbols)] = list(symbols.values())
    return table


def _to_code_points(strings: list[str]) -> np.ndarray:
    return np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)


def _get_lengths(sequences: list) -> np.ndarray:
    return np.fromiter(map(len, sequences), np.int64)
