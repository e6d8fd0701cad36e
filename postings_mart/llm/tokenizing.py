"""Encode batches of texts as token ids using a Hugging Face `tokenizers` definition file."""

import re
from functools import cached_property
from itertools import batched
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from postings_mart.llm.common.ragged import Ragged, lengths_to_offsets
from postings_mart.llm.common.words import is_byte_in, split_at

CACHE_SLOT_BITS = 21
_KEY_BYTES = 24
_IDS_PER_SLOT = 10
_KEY_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)
_WORDS_PER_CALL = 100

# Covers words adjacent to punctuation and to every kind of ASCII whitespace, both single and repeated.
_PROBE_TEXT = (
    " The cat's  2nd\tnap,\nthe\r\n\n(last) one\vof\f1999 ... é ! e.g. U.S.A. wait.., it's. unbelievably zqxjk. "
    "camelCase Größe ÉTÉ ΟΔΟΣ Жизнь mixЖΩé "
)
# End of the Latin, Greek and Cyrillic blocks, where normalization never combines adjacent letters.
_ALPHABETS_END = 0x530
# Matches added tokens such as <|endoftext|> or [SEP], which word splitting can neither break nor create.
_BRACKETED_PATTERN = re.compile(r"[<\[]\S*[>\]]")


class _WordCache:
    """Fixed-size, direct-mapped cache of token ids for recently seen words, indexed by word hash."""

    def __init__(self, id_dtype: np.dtype):
        self._keys = np.zeros((1 << CACHE_SLOT_BITS, len(_KEY_FACTORS)), np.uint64)
        self._ids = np.zeros((len(self._keys), _IDS_PER_SLOT), id_dtype)
        self._counts = np.zeros(len(self._keys), np.uint8)

    @staticmethod
    def _keys_and_slots(words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cache key and slot. A key is the zero-padded word prefix plus a length byte."""
        padded = np.append(words.values, np.zeros(_KEY_BYTES, np.uint8))
        keys = np.lib.stride_tricks.sliding_window_view(padded, _KEY_BYTES)[
            words.offsets[:-1]
        ]
        lengths = np.minimum(words.lengths, _KEY_BYTES).astype(np.uint8)
        keys *= np.arange(_KEY_BYTES, dtype=np.uint8) < lengths[:, None]
        keys[:, -1] = lengths
        keys = keys.view(np.uint64)
        return keys, (
            (keys ^ keys >> 29) @ _KEY_FACTORS >> 64 - CACHE_SLOT_BITS
        ).astype(np.int64)

    def recall(self, words: Ragged) -> tuple[np.ndarray, Ragged]:
        """Return a cache hit mask for `words` and the token ids of the hits."""
        keys, slots = self._keys_and_slots(words)
        hits = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        counts = self._counts.take(slots[hits])
        ids = self._ids.take(slots[hits], axis=0)
        return hits, Ragged(
            ids[np.arange(_IDS_PER_SLOT, dtype=np.uint8) < counts[:, None]],
            lengths_to_offsets(counts),
        )

    def keep(self, words: Ragged, ids: Ragged) -> None:
        """Cache the words that fit in a slot, evicting any entries already in those slots."""
        keys, slots = self._keys_and_slots(words)
        cacheable = np.flatnonzero(
            (words.lengths < _KEY_BYTES) & (ids.lengths <= _IDS_PER_SLOT)
        )
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        entries = ids.take(cacheable[first_indices])
        self._keys[slots], self._counts[slots] = (
            keys[cacheable[first_indices]],
            entries.lengths,
        )
        self._ids[
            slots[entries.owners],
            np.arange(len(entries.values)) - entries.offsets[entries.owners],
        ] = entries.values


def _dictionary_encode_words(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Dictionary-encode whitespace-delimited words like `Words.coded`.

    A trailing period or comma after an ASCII letter is split off as a separate word.
    """
    words = split_at(Ragged.from_binary(texts))
    word_bytes = words.spellings()
    ends = word_bytes.offsets[1:]
    last, second_last = (
        words.by_text.holding(word_bytes.values.take(ends - offset, mode="clip"))
        for offset in (1, 2)
    )
    follows_letter = is_byte_in(second_last, ascii_letters.encode()) & (
        word_bytes.lengths > 1
    )
    splits = np.flatnonzero(is_byte_in(last, b".,") & follows_letter)
    codes, vocabulary = Ragged(
        word_bytes.values, np.insert(word_bytes.offsets, splits + 1, ends[splits] - 1)
    ).distinct()
    return (
        Ragged(
            codes,
            words.by_text.offsets + np.searchsorted(splits, words.by_text.offsets),
        ),
        vocabulary,
    )


class TextEncoder:
    """Encodes full texts without adding special tokens.

    Many tokenizers discard whitespace and encode each word independently. For those, words are cached across
    chunks, and uncached words made up only of letters go directly to the tokenizer's model. If that fast path
    disagrees with the tokenizer on a probe text, texts are encoded whole instead. When the encoder is broadcast,
    each Python worker keeps its cache until the job ends.
    """

    def __init__(self, definition: str):
        self.definition = definition

    def __reduce__(self) -> tuple:
        return TextEncoder, (self.definition,)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def id_count(self) -> int:
        return max(self._tokenizer.get_vocab().values()) + 1

    @cached_property
    def _memory(self) -> _WordCache:
        return _WordCache(np.min_scalar_type(self.id_count))

    @cached_property
    def _model_spellings(self) -> dict[int, str]:
        """Map each letter's code point to its normalized, pre-tokenized form, if that form is a single piece."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        char_map = {}
        for letter in filter(str.isalpha, map(chr, range(_ALPHABETS_END))):
            normalized = (
                normalizer.normalize_str(letter) if normalizer is not None else letter
            )
            pieces = (
                pre_tokenizer.pre_tokenize_str(normalized)
                if pre_tokenizer is not None
                else []
            )
            if normalized.isalpha() and len(pieces) == 1:
                char_map[ord(letter)] = pieces[0][0]
        return char_map

    @cached_property
    def works_word_by_word(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if not all(
            _BRACKETED_PATTERN.fullmatch(token.content) for token in added_tokens
        ):
            return False
        return self._word_by_word(pa.array([_PROBE_TEXT])).values.tolist() == self._ids(
            _PROBE_TEXT
        )

    def encode(self, texts: pa.Array) -> Ragged:
        if self.works_word_by_word:
            return self._word_by_word(texts)
        return Ragged.from_lists(
            pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.uint32()))
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _word_by_word(self, texts: pa.Array) -> Ragged:
        codes, vocabulary = _dictionary_encode_words(texts)
        is_cached, cached_ids = self._memory.recall(vocabulary)
        miss_indices = np.flatnonzero(~is_cached)
        new_words = vocabulary.take(miss_indices).to_binary().cast(pa.string())
        is_alpha = (
            pc.binary_length(
                pc.utf8_ltrim(new_words, "".join(map(chr, self._model_spellings)))
            ).to_numpy()
            == 0
        )

        vocab_indices = [np.flatnonzero(is_cached)]
        id_parts = [cached_ids]
        for mask, encode in (is_alpha, self._by_model), (~is_alpha, self._by_tokenizer):
            ids = encode(new_words.filter(mask).to_numpy(zero_copy_only=False))
            self._memory.keep(vocabulary.take(miss_indices[mask]), ids)
            vocab_indices.append(miss_indices[mask])
            id_parts.append(ids)
        ids_by_word = Ragged.joined(id_parts).take(
            np.argsort(np.concatenate(vocab_indices)).take(codes.values)
        )
        return Ragged(ids_by_word.values, ids_by_word.offsets[codes.offsets])

    def _by_model(self, words: np.ndarray) -> Ragged:
        ids = []
        offsets = [0]
        tokenize = self._tokenizer.model.tokenize
        char_map = self._model_spellings
        for word in words:
            ids += [token.id for token in tokenize(word.translate(char_map))]
            offsets.append(len(ids))
        return Ragged(np.array(ids, np.uint32), np.array(offsets))

    def _by_tokenizer(self, words: np.ndarray) -> Ragged:
        ids, counts = [], []
        for batch in batched(words, _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                list(batch), is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts += np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            ).tolist()
        return Ragged(
            np.array(ids, np.uint32), lengths_to_offsets(np.array(counts, np.int64))
        )
