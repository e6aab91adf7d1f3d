"""Text tokenization inside Spark tasks, using a Hugging Face ``tokenizers`` definition."""

import os
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from panelcast.llm.words import Words, lengths_to_offsets

# Each worker caches token ids by word until the cache reaches this size.
MEMORY_BYTES = 96 * 1024 * 1024

_TEXTS_PER_CALL = 2_000
_WORDS_PER_CALL = 100
_PROBE_TEXT = " It's\n\n4.5 €,\tnaïve\r\n(word) \x0b\x0c word "


class Encoder:
    """Encodes whole texts, without special tokens, truncation or padding.

    Many tokenizers split on whitespace and discard it. A text's token ids are then the concatenated
    ids of its words, so each distinct word is encoded once and cached, which is several times
    faster.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words, self._ids = pa.array([], pa.string()), self._directly([])
        full_text_ids, per_word_ids = (
            self._directly(texts).flatten()
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self.by_words = full_text_ids.equals(per_word_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if self.by_words:
            words = Words.split(texts)
            ids = self._remembered(words.vocabulary).take(words.codes)
            text_boundaries = words.offsets
        else:
            ids = self._directly(_decode_strings(texts))
            text_boundaries = np.arange(len(texts) + 1)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_boundaries]

    def _directly(self, texts: list[str]) -> pa.LargeListArray:
        lengths, ids = [], [np.zeros(0, np.uint32)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            lengths += map(len, id_lists)
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.array(lengths)), np.concatenate(ids)
        )

    def _together(self, words: list[str]) -> pa.LargeListArray:
        """Encode words in space-joined batches, mapping tokens to words by character offset."""
        word_starts = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words)) + 1
        )
        token_starts = [np.zeros(0, np.int64)]
        ids = [np.zeros(0, np.uint32)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            text = " ".join(words[start : start + _WORDS_PER_CALL])
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids.append(np.array(encoding.ids, np.uint32))
            token_starts.append(
                np.fromiter(map(itemgetter(0), encoding.offsets), int)
                + word_starts[start]
            )
        offsets = np.concatenate(token_starts).searchsorted(word_starts - 1)
        return pa.LargeListArray.from_arrays(offsets, np.concatenate(ids))

    def _remembered(self, vocabulary: pa.Array) -> pa.LargeListArray:
        """Encode distinct words via the cache. Frequent words tend to appear before it fills up."""
        vocab_idx = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(vocab_idx >= 0)
        positions = np.full(len(vocabulary), -1)
        positions[vocab_idx[cache_hits]] = np.arange(len(cache_hits))
        cache_misses = np.flatnonzero(positions < 0)
        positions[cache_misses] = len(cache_hits) + np.arange(len(cache_misses))

        new_words = vocabulary.take(cache_misses).cast(pa.string())
        new_ids = self._together(_decode_strings(new_words))
        ids = pa.concat_arrays([self._ids.take(cache_hits), new_ids]).take(positions)
        if self._words.nbytes + self._ids.nbytes < MEMORY_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return ids


def _decode_strings(texts: pa.Array) -> list[str]:
    """Decode an Arrow array to Python strings, replacing invalid UTF-8 bytes."""
    raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [text.decode("utf-8", "replace") for text in raw]
