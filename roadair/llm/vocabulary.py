"""Turning texts into token ids with a published vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from importlib import import_module
from pathlib import Path

import numpy as np
import pyarrow as pa

from roadair.llm.arrays import lengths_to_offsets, concat_ranges
from roadair.llm.text import TextBatch, byte_class

# How byte-level vocabularies in rank files split a text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A long piece of white space, exactly as `SPLIT_PATTERN` bounds it. The tokenizer's own matcher
# runs out of stack on about a million such characters, so these pieces are handed over ready cut.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_WHITESPACE_RUN = re.compile(
    rf"([{_WHITESPACE_CHARS}](?<![{_WHITESPACE_CHARS}]{{2}})[{_WHITESPACE_CHARS}]{{9999,}})(?![^{_WHITESPACE_CHARS}])"
)

# The bytes with which no white space of Unicode begins.
_NON_WHITESPACE_MASK = np.frombuffer(
    byte_class(set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3}), bool
)

# From a column of texts to the ids of each. A null text has none.
Encoder = Callable[[pa.Array], list[np.ndarray]]


@dataclass(frozen=True)
class Vocabulary:
    """The content of a tokenizer's file, which travels with the tasks, and its special ids."""

    name: str
    content: bytes
    size: int
    end_id: int

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Read a `.tiktoken` rank file, a `.json` tokenizer or a SentencePiece `.model`.

        `folder` is local to this process, and by default the one that TOKENIZER_DIR names.
        """
        content = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
        _, size, end_id = _load_encoder(name, content)
        return cls(name, content, size, end_id)

    @property
    def dtype(self) -> str:
        """The narrowest little-endian type that holds every id."""
        return "<u2" if self.size <= 1 << 16 else "<u4"

    def encoder(self) -> Encoder:
        """A tokenizer that reads the names of special tokens in a text as ordinary text."""
        return _load_encoder(self.name, self.content)[0]


def _load_encoder(name: str, content: bytes) -> tuple[Encoder, int, int]:
    formats = {
        ".tiktoken": _load_tiktoken,
        ".json": _load_hf_tokenizer,
        ".model": _load_sentencepiece,
    }
    if Path(name).suffix not in formats:
        raise ValueError(f"{name} does not end in one of {', '.join(formats)}")
    return formats[Path(name).suffix](content)


def _make_batch_encoder(encode: Callable[[str], list[int]]) -> Encoder:
    return lambda texts: [
        np.array(encode(text or ""), np.uint32) for text in texts.to_pylist()
    ]


def _load_hf_tokenizer(content: bytes) -> tuple[Encoder, int, int]:
    tokenizer = import_module("tokenizers").Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    size = tokenizer.get_vocab_size()
    end_id = tokenizer.token_to_id("<|endoftext|>")
    encoder = _make_batch_encoder(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    )
    return (encoder, size + 1, size) if end_id is None else (encoder, size, end_id)


def _load_sentencepiece(content: bytes) -> tuple[Encoder, int, int]:
    processor = import_module("sentencepiece").SentencePieceProcessor(
        model_proto=content
    )
    encoder = _make_batch_encoder(processor.encode)
    size = len(processor)
    end_id = processor.eos_id()
    return (encoder, size + 1, size) if end_id < 0 else (encoder, size, end_id)


def _load_tiktoken(content: bytes) -> tuple[Encoder, int, int]:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    end_id = max(ranks.values()) + 1
    token_bytes = np.zeros(end_id, np.int32)
    token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    @cache
    def splitting_by(pattern: str):
        return import_module("tiktoken").Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    encoding = splitting_by(SPLIT_PATTERN)

    def merge(raw: bytes) -> np.ndarray:
        ids = []
        for number, part in enumerate(_LONG_WHITESPACE_RUN.split(raw.decode())):
            chosen = splitting_by(r"\s+") if number % 2 else encoding
            ids.append(chosen.encode_to_numpy(part, disallowed_special=()))
        return np.concatenate(ids)

    return lambda texts: _encode_by_words(texts, merge, token_bytes), end_id + 1, end_id


def _encode_by_words(
    column: pa.Array, merge: Callable[[bytes], np.ndarray], token_bytes: np.ndarray
) -> list[np.ndarray]:
    """Merge each distinct word of a batch once, which takes a third of the time.

    `SPLIT_PATTERN` always splits before a space that no other white space follows, so the words
    between such places have the same ids in any company.
    """
    texts = TextBatch.of(column)
    data = texts.data
    spaces = np.flatnonzero(data == ord(" "))
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[spaces[_NON_WHITESPACE_MASK[data[spaces + 1]]]] = True
    is_cut[texts.offsets] = is_cut[texts.offsets[1:] - 1] = True
    cuts = np.flatnonzero(is_cut)

    buffers = [None, pa.py_buffer(cuts), pa.py_buffer(texts.raw)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(cuts) - 1, buffers
    ).dictionary_encode()
    _, bounds, spelling = words.dictionary.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(words.dictionary) + 1)
    spelling = spelling[: bounds[-1]].to_pybytes()
    letters = np.frombuffer(spelling + b" ", np.uint8)
    first = letters[bounds[:-1]]
    second = letters[bounds[:-1] + 1]
    splits_itself = (
        (first == ord(" ")) & _NON_WHITESPACE_MASK[second] & (np.diff(bounds) > 1)
    )
    calls = np.union1d(bounds[:-1][~splits_itself], [0, bounds[-1]]).tolist()
    ids = np.concatenate([merge(spelling[a:b]) for a, b in zip(calls, calls[1:])])

    id_bounds = np.searchsorted(lengths_to_offsets(token_bytes[ids]), bounds)
    id_counts = np.diff(id_bounds)
    numbers = np.asarray(words.indices)
    firsts = np.searchsorted(cuts, texts.offsets).tolist()
    # The last word of each text is the line feed that `Texts` put after it.
    spelled = (numbers[start : stop - 1] for start, stop in zip(firsts, firsts[1:]))
    return [ids[concat_ranges(id_bounds[text], id_counts[text])] for text in spelled]
