"""Text tokenization within a task. Token ids are serialized as little-endian unsigned 32-bit integers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from addonkeys.llm.tasks import run_bounds

ID_TYPE = np.dtype("<u4")

# Maximum number of words in each worker's token id cache (about 120 MB).
_WORD_CACHE_SIZE = 690_000
_TEXT_BYTES_PER_BATCH = 4 << 20
_WORDS_PER_BATCH = 512


class TextEncoder:
    """Encodes each text with a single tokenizer call."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the serialized token ids of each text."""
        for text in texts:
            yield np.array(
                self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids,
                ID_TYPE,
            ).tobytes()


class WordEncoder(TextEncoder):
    """Encodes each distinct word once. Matches :class:`TextEncoder` if the tokenizer splits on and drops whitespace."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        batch_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy()) // _TEXT_BYTES_PER_BATCH
        )
        for start, end in pairwise(run_bounds(batch_ids)):
            words = pc.ascii_split_whitespace(texts[start:end])
            dict_encoded = words.flatten().dictionary_encode()
            ids = self._look_up(
                dict_encoded.dictionary.to_numpy(zero_copy_only=False)
            ).take(dict_encoded.indices)
            yield from pc.binary_join(
                pa.ListArray.from_arrays(words.offsets, ids), b""
            ).to_pylist()

    def _look_up(self, words: np.ndarray) -> pa.Array:
        ids = pa.array(map(self._known.get, words), pa.binary())
        is_cache_miss = ids.is_null()
        new_words = words[is_cache_miss.to_numpy(zero_copy_only=False)].tolist()
        new_ids = list(self._tokenize(new_words))
        self._known.update(
            islice(zip(new_words, new_ids), _WORD_CACHE_SIZE - len(self._known))
        )
        return pc.replace_with_mask(ids, is_cache_miss, pa.array(new_ids, pa.binary()))

    def _tokenize(self, words: list[str]) -> Iterator[bytes]:
        for batch_start in range(0, len(words), _WORDS_PER_BATCH):
            batch = words[batch_start : batch_start + _WORDS_PER_BATCH]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE).tobytes()
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * ID_TYPE.itemsize
            )
            yield from (ids[start:end] for start, end in pairwise(offsets.tolist()))


@lru_cache(maxsize=1)
def encoder(definition: str, by_word: bool) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached across successive tasks on the same worker."""
    return WordEncoder(definition) if by_word else TextEncoder(definition)
