"""Batch byte-level BPE encoding that tokenizes each distinct word only once."""

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from patronage.llm.kernels.batches import byte_lengths, flatten_bytes, slice_by_size
from patronage.llm.kernels.words import is_space

ID_TYPE = np.dtype("<u4")
# Word count above which the cache is cleared, and the maximum word length worth caching.
_CACHE_WORDS, _CACHED_LENGTH = 1 << 21, 40
_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.uint32())})
_CHUNK_BYTES = 1 << 22
# Possible second-to-last bytes of non-ASCII whitespace characters in UTF-8.
_BEFORE_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
# Latin-1 letters with an optional leading space, which the pre-tokenizer would not split.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]+|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")
# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_BYTE_TO_UNICODE = dict(zip([*range(33), *range(127, 161), 173], count(256)))


class Encoder:
    """Produces the same token ids as a `tokenizers` definition, without adding special tokens.

    A byte-level pre-tokenizer never joins whitespace to the preceding word, or punctuation to a
    letter, so texts can be split at those boundaries into cacheable words. Other tokenizers fall
    back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.cache = _CACHE_SCHEMA.empty_table()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, built lazily so that only its definition is sent to the executors."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def goes_by_words(self) -> bool:
        """Whether encoding word by word gives the same ids as encoding the whole text."""
        splitter = self.tokenizer.pre_tokenizer
        added = self.tokenizer.get_added_tokens_decoder()
        return (
            self.tokenizer.normalizer is None
            and isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and all(
                re.fullmatch(r"<[^\s.,]+>", t.content) and not t.rstrip
                for t in added.values()
            )
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each UTF-8 text."""
        for chunk in slice_by_size(byte_lengths(texts), _CHUNK_BYTES):
            data, offsets = flatten_bytes(texts[chunk])
            splits = self._cuts(data, offsets).astype(np.int32)
            buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
            words = pa.Array.from_buffers(
                pa.binary(), len(splits) - 1, buffers
            ).dictionary_encode()
            ids_per_word = self._look_up(words.dictionary).take(words.indices)
            ids = ids_per_word.values.to_numpy()
            id_offsets = ids_per_word.offsets.to_numpy()
            for start, stop in pairwise(
                id_offsets[np.searchsorted(splits, offsets)].tolist()
            ):
                yield ids[start:stop]
            pa.default_memory_pool().release_unused()

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.goes_by_words:
            is_letter = (data | np.uint8(32)) - np.uint8(ord("a")) < 26
            is_boundary[1:-1] = is_letter[:-1] & (
                (data[1:] == ord(".")) | (data[1:] == ord(","))
            )
            space_mask = is_space(data)
            penultimate_idx = np.flatnonzero(space_mask[2:] & ~space_mask[1:-1])
            is_boundary[penultimate_idx + 2] = ~_BEFORE_WIDE_SPACE[
                data[penultimate_idx]
            ]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, using a columnar cache (1/5 the size of a dict)."""
        if len(self.cache) > _CACHE_WORDS:
            self.cache = _CACHE_SCHEMA.empty_table()
        positions = pc.index_in(self.cache["word"], words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        new_ids = map(self._tokenize, new_words.to_numpy(zero_copy_only=False))
        new_entries = pa.table([new_words, list(new_ids)], schema=_CACHE_SCHEMA)
        entries = pa.concat_tables(
            [self.cache.filter(positions.is_valid()), new_entries]
        )
        cacheable = new_entries.filter(byte_lengths(new_words) <= _CACHED_LENGTH)
        self.cache = pa.concat_tables([self.cache, cacheable])
        return entries["ids"].combine_chunks().take(np.argsort(np.append(hits, misses)))

    def _tokenize(self, word: bytes) -> list[int]:
        if self.goes_by_words and _PLAIN_WORD.fullmatch(word):
            byte_level_word = word.decode("latin-1").translate(_BYTE_TO_UNICODE)
            return [
                token.id for token in self.tokenizer.model.tokenize(byte_level_word)
            ]
        return self.tokenizer.encode(
            word.decode(errors="replace"), add_special_tokens=False
        ).ids
