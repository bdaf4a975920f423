"""Token ids of whole texts, from a file of the `tokenizers` library.

A byte-level BPE never merges across the end of a word, so for such a tokenizer each distinct word
of a batch is encoded once. The ids are the same as from encoding every text, at a fraction of the
cost. Other tokenizers are given the texts as they are.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from feetrace.llm.workers import array_from_buffers, array_to_buffers, text_batch_slices

TOKEN_ID_DTYPE = np.dtype("<u4")

_BYTES_PER_BATCH = 1 << 20
_WORDS_PER_BATCH = 256
# In UTF-8, the last byte but one of each white space character beyond ASCII.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


class Encoder:
    """A tokenizer, from the text of its JSON file. It adds no special tokens and cuts no text."""

    def __init__(self, definition: str) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Runs of `texts`, each with all its ids in a row and the number of them for each text."""
        runs = list(text_batch_slices(texts, _BYTES_PER_BATCH))
        if self._token_bytes is None:
            yield from ((run, *self._ids(texts[run])) for run in runs)
            return
        words, text_edges = zip(*(_split_words(texts[run]) for run in runs))
        coded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        ids_of = self._ids_of_words(coded.dictionary)
        codes = coded.indices
        for run, edges in zip(runs, text_edges):
            offsets, data = array_to_buffers(ids_of.take(codes[: edges[-1]]))
            yield run, data.view(TOKEN_ID_DTYPE), np.diff(
                offsets[edges]
            ) // TOKEN_ID_DTYPE.itemsize
            codes = codes[edges[-1] :]

    def _ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.empty(0, TOKEN_ID_DTYPE)], []
        for run in text_batch_slices(texts, _BYTES_PER_BATCH // 16):
            encoded = self._tokenizer.encode_batch_fast(
                texts[run].to_pylist(), False, False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(each.ids for each in encoded), TOKEN_ID_DTYPE
                )
            )
            counts += map(len, encoded)
        return np.concatenate(ids), np.array(counts)

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Each word's ids as bytes. Words are encoded in long rows, and parted by their lengths."""
        offsets, data = array_to_buffers(words)
        begins_row = ~np.isin(offsets, _word_ends(data))
        begins_row[::_WORDS_PER_BATCH] = True
        ids, _ = self._ids(array_from_buffers(pa.string(), offsets[begins_row], data))
        ids_before = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return array_from_buffers(
            pa.binary(), ids_before * TOKEN_ID_DTYPE.itemsize, ids
        )


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """An `Encoder` that the tasks of one worker share."""
    return Encoder(definition)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """The places of the spaces and line feeds that follow anything but white space."""
    places = (
        np.flatnonzero(((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20))
        + 1
    )
    return places[
        (data[places - 1] < 0x80) | ~np.isin(data[places - 2], _WIDE_SPACE_BYTES)
    ]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words, each with the white space before it, and where each text's words begin."""
    offsets, data = array_to_buffers(texts)
    is_edge = np.zeros(len(data) + 1, bool)
    is_edge[offsets] = is_edge[_word_ends(data)] = True
    edges = np.flatnonzero(is_edge)
    return array_from_buffers(pa.string(), edges, data), np.searchsorted(edges, offsets)


def _token_bytes(definition: dict) -> np.ndarray | None:
    """The bytes that each id stands for, if the tokenizer is known to encode word by word."""
    splitter, model, added = (
        definition[key] for key in ("pre_tokenizer", "model", "added_tokens")
    )
    by_word = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    extras = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        definition["normalizer"]
        or not by_word.items() <= (splitter or {}).items()
        or model.get("type") != "BPE"
        or any(map(model.get, extras))
        or sum(len(token) == 1 for token in model["vocab"]) < 256
        or any(each["lstrip"] or each["rstrip"] for each in added)
        or any(each["content"].split() != [each["content"]] for each in added)
    ):
        return None
    sizes = {number: len(token) for token, number in model["vocab"].items()}
    sizes |= {each["id"]: len(each["content"].encode()) for each in added}
    return np.array(
        [sizes.get(number, 0) for number in range(max(sizes) + 1)], np.int32
    )
