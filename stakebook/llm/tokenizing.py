"""Batch encoding of texts into token ids with the `tokenizers` library."""

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stakebook.llm.batches import slice_batches, sizes_to_offsets

# Token ids are packed into Spark binary columns as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 6 << 20
_REMEMBERED_WORDS = 1_000_000
_TEXTS_PER_CALL = 200

# Pattern for a word of only Latin, Greek or Cyrillic letters, and the punctuation that may follow it.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿα-ωА-я]+"
_MARKS = ".,;:!?"
_PROBE_TEXT = (
    " The  tower's\tÉté, straße.\nWHY?! 12.5% <|endoftext|>x é λόγος мир; a-b  end. "
)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition, which is sent to Spark tasks, and the end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, name: str, end_id: int, folder: str | None = None) -> Self:
        """Load the tokenizer file `name` from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )


class Encoder:
    """Encodes texts to the same token ids as the library, several times faster when per-word caching is possible.

    A tokenizer that uses an end-of-word suffix and discards whitespace encodes each word independently of context.
    In that case, each task tokenizes every distinct word once and assembles the output from the cached results.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = vocabulary.end_id
        self._forget_words()

        self.largest_id = max(self._end_id, *self._tokenizer.get_vocab().values())
        self.by_word = bool(getattr(self._tokenizer.model, "end_of_word_suffix", None))
        if self.by_word:
            letters = "".join(
                re.findall(_LETTERS, "".join(map(chr, range(ord("я") + 1))))
            )
            self._spelling = str.maketrans(
                {letter: self._as_the_model_sees(letter) for letter in letters}
            )
            self._ignores_case = "AZ".translate(self._spelling) == "az".translate(
                self._spelling
            )
            self.by_word = self._from_words(pa.array([_PROBE_TEXT])) == self._each(
                pa.array([_PROBE_TEXT])
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, appending the end-of-document token to each text."""
        encoded = self._from_words(texts) if self.by_word else self._each(texts)
        offsets = encoded.offsets.to_numpy().astype(np.int64)
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], self._end_id)
        return ids.astype(TOKEN_DTYPE, copy=False), offsets + np.arange(len(offsets))

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the `doc_id` column, token ids and offsets for a task's documents, a few megabytes at a time."""
        for batch in slice_batches(batches, _SLICE_BYTES):
            yield batch["doc_id"], *self.encode(batch["text"].cast(pa.string()))
            pa.default_memory_pool().release_unused()
        # Clear the cache: the worker is reused for other tasks and would otherwise retain this memory.
        self._forget_words()
        pa.default_memory_pool().release_unused()

    def _forget_words(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), _to_list_array([], [0])

    def _from_words(self, texts: pa.Array) -> pa.ListArray:
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget_words()
        words = pc.ascii_split_whitespace(texts)
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words.values]).dictionary_encode()
        self._learn(dict_array.dictionary[num_cached:])
        return _concat_lists(
            self._word_ids.take(dict_array.indices[num_cached:]),
            words.offsets.to_numpy(),
        )

    def _learn(self, words: pa.Array) -> None:
        """Tokenize and cache new words.

        A word such as 'Tower,' is composed from the parts 'tower' and ',', which are cached after the new words.
        """
        is_simple = pc.match_substring_regex(words, f"^{_LETTERS}[{_MARKS}]*$")
        letters = pc.ascii_rtrim(
            pc.ascii_lower(words) if self._ignores_case else words, _MARKS
        )
        punctuation = pc.replace_substring_regex(
            words, f"^{_LETTERS}", "", max_replacements=1
        )
        parts = [
            pc.if_else(is_simple, letters, words),
            pc.if_else(is_simple, punctuation, ""),
        ]

        num_cached, num_new = len(self._words), len(words)
        dict_array = pa.concat_arrays([self._words, words, *parts]).dictionary_encode()
        part_indices = (
            dict_array.indices.to_numpy()[num_cached + num_new :]
            .reshape(2, num_new)
            .T.ravel()
        )
        uncached_indices = np.unique(part_indices[part_indices >= num_cached])
        lookup = pa.concat_arrays(
            [
                self._word_ids,
                self._words_alone(dict_array.dictionary.take(uncached_indices)),
            ]
        )
        positions = np.arange(len(dict_array.dictionary))
        positions[uncached_indices] = num_cached + np.arange(len(uncached_indices))

        composed = _concat_lists(
            lookup.take(positions[part_indices]), np.arange(0, 2 * num_new + 1, 2)
        )
        self._words = dict_array.dictionary
        self._word_ids = pa.concat_arrays(
            [self._word_ids, composed, lookup.take(positions[num_cached + num_new :])]
        )

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized))
            if pre_tokenizer
            else normalized
        )

    def _words_alone(self, words: pa.Array) -> pa.ListArray:
        """Tokenize each word independently.

        Alphabetic words need no pre-tokenization and are normalized per character, so they go directly to the model.
        """
        is_alpha = pc.match_substring_regex(words, f"^{_LETTERS}$").to_numpy(
            zero_copy_only=False
        )
        normalized = (
            " ".join(words.filter(is_alpha).to_pylist())
            .translate(self._spelling)
            .split()
        )
        ids, offsets = [], [0]
        for tokens in map(self._tokenizer.model.tokenize, normalized):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        alpha_first = pa.concat_arrays(
            [_to_list_array(ids, offsets), self._each(words.filter(~is_alpha))]
        )
        return alpha_first.take(
            np.where(
                is_alpha, np.cumsum(is_alpha), len(normalized) + np.cumsum(~is_alpha)
            )
            - 1
        )

    def _each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [np.zeros(0, np.uint32)]
        token_counts = []
        for batch in batched(texts.to_pylist(), _TEXTS_PER_CALL):
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            chunks.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            token_counts.extend(map(len, ids))
        return _to_list_array(np.concatenate(chunks), sizes_to_offsets(token_counts))


def _to_list_array(
    ids: np.ndarray | list[int], offsets: np.ndarray | list[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(ids, pa.uint32())
    )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive `offsets` into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
