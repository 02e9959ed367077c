"""Byte-level BPE vocabularies, and fast encoding with them inside tasks."""

import base64
import json
import os
import re
import unicodedata
from collections.abc import Callable
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import tokenizers

from platescore.llm.arrays import Ragged, lengths_to_offsets

# How the byte-level vocabularies cut a text into words before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Texts are best encoded this much at a time, so that most of their chunks repeat.
ENCODING_BLOCK_BYTES = 8 << 20

# By byte: true unless the UTF-8 form of some white space begins with it.
_NON_WHITESPACE_BYTES = ~np.isin(
    np.arange(256), [*b"\t\n\v\f\r ", 0xC2, 0xE1, 0xE2, 0xE3]
)
_LONG_WHITESPACE_LENGTH = 100_000
_LONG_WHITESPACE_PATTERN = regex.compile(
    rf"(?<!\s)\s{{{_LONG_WHITESPACE_LENGTH},}}+(?=\S)"
)
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u036f]")


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Each token's bytes and id, from a ``.tiktoken`` rank file or a byte-level BPE ``.json`` file."""
    if path.endswith(".json"):
        return _parse_json_ranks(json.loads(Path(path).read_bytes()))
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def _parse_json_ranks(description: dict) -> dict[bytes, int]:
    model = description["model"]
    splitter = description["pre_tokenizer"] or {}
    is_plain = splitter.get("type") == "ByteLevel" and not splitter["add_prefix_space"]
    if model["type"] != "BPE" or description["normalizer"] or not is_plain:
        raise ValueError(
            "Only byte-level BPE without a normalizer or a prefix space is supported."
        )
    merged = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged != sorted(merged):
        raise ValueError("The vocabulary's ids must follow the order of its merges.")
    # The file spells a visible byte as its Latin-1 character and numbers the others from U+0100.
    hidden = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    to_latin1 = {256 + place: byte for place, byte in enumerate(hidden)}
    special = {token["id"] for token in description["added_tokens"]}
    return {
        token.translate(to_latin1).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if rank not in special
    }


def make_word_splitter(pattern: str) -> Callable[[str], list[str]]:
    """A function that lists the matches of ``pattern`` in a text.

    The ``regex`` module is the fastest way, but knows letters that are too new for the tokenizer libraries. Texts
    with such recent characters are therefore split by one of those.
    """
    find_all = regex.compile(pattern).findall
    library = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(pattern), "removed", invert=True
    )

    def split(text: str) -> list[str]:
        if _NON_LATIN_PATTERN.search(text) and "Cn" in map(
            unicodedata.category, set(text)
        ):
            return [word for word, _ in library.pre_tokenize_str(text)]
        return find_all(text, concurrent=False)

    return split


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """True at each space of UTF-8 text that is surely followed by something else than white space."""
    opens = data == ord(" ")
    opens[-1:] = False
    spaces = np.flatnonzero(opens)
    opens[spaces] = _NON_WHITESPACE_BYTES[data[1:][spaces]]
    return opens


class Tokenizer:
    """Encodes as the ``tokenizers`` and ``tiktoken`` libraries do; a special token's string is ordinary text.

    Texts are cut into chunks before each space that opens a word, which no token crosses, and each distinct chunk
    is encoded once. Either kind of file runs on tiktoken's engine, which is several times faster. The file is
    read once, where the job is planned, and the object is broadcast, so executors need no copy of it.
    """

    def __init__(self, path: str):
        self._ranks = read_ranks(path)
        self.size = max(self._ranks.values()) + 1
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(self._ranks.values())] = list(map(len, self._ranks))

    @cached_property
    def _engine(self) -> tiktoken.Encoding:
        # White space at the very end is one word; saying so first spares the engine from backtracking through it.
        # Without any special token, the engine would look for one at every character.
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN.replace(r"|\s+(?!", r"|\s++$|\s+(?!"),
            mergeable_ranks=self._ranks,
            special_tokens={"<|endoftext|>": self.size},
        )

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Ragged:
        """The 32-bit ids of each text, followed by ``end_id`` if one is given."""
        text_bytes = Ragged.of_bytes(texts)
        is_cut = np.append(_word_start_mask(text_bytes.values), True)
        is_cut[text_bytes.offsets[1:] - 1] = False
        is_cut[text_bytes.offsets] = True
        cuts = np.flatnonzero(is_cut)
        numbered = Ragged(text_bytes.values, cuts).to_binaries().dictionary_encode()
        chunks = Ragged(
            numbered.indices.to_numpy(), np.searchsorted(cuts, text_bytes.offsets)
        )
        ids = chunks.substitute(self._encode_chunks(numbered.dictionary))
        if end_id is None:
            return ids
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], end_id),
            ids.offsets + np.arange(len(ids) + 1),
        )

    def _encode_chunks(self, chunks: pa.Array) -> Ragged:
        """Chunks that open with a word stay apart when joined, so few calls of the engine are needed."""
        joined = Ragged.of_bytes(chunks)
        starts = joined.offsets[:-1]
        apart = starts[
            (starts > 0)
            & ~(_word_start_mask(joined.values)[starts] & (joined.lengths > 1))
        ]
        runs = Ragged(joined.values, np.array([0, *apart, len(joined.values)]))
        parts = [
            part for run in runs for part in self._encode_parts(run.tobytes().decode())
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *parts])
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), joined.offsets),
        )

    def _encode_parts(self, text: str) -> list[np.ndarray]:
        """Cut where a huge word of white space ends, since the engine can only match one at the end of a text."""
        cuts = (
            [run.end() - 1 for run in _LONG_WHITESPACE_PATTERN.finditer(text)]
            if len(text) > _LONG_WHITESPACE_LENGTH
            else []
        )
        parts = (text[start:stop] for start, stop in pairwise([0, *cuts, len(text)]))
        return [
            self._engine.encode_to_numpy(part, disallowed_special=())
            for part in parts
            if part
        ]
