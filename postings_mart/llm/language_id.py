"""Word- and document-level language identification with a linear-chain conditional random field.

Each word is scored on its affixes, character n-grams and lexicon membership. Learned transition scores propagate
evidence between adjacent words, so a word shared by several languages is disambiguated by its context.

Labels are available only for documents, not words. The model is therefore trained on synthetic code-switched
sequences built from spans of the labelled documents, where each word inherits its document's language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postings_mart.llm.common.documents import (
    balanced_sample,
    doc_id,
    deterministic_uniform,
    sanitize_text,
)
from postings_mart.llm.common.ragged import Ragged, concat_ranges
from postings_mart.llm.common.tasks import Columns, map_chunks
from postings_mart.llm.common.words import (
    CharCategory,
    Words,
    to_code_points,
    is_in_category,
    unicode_lower,
)
from postings_mart.llm.crf import forward_backward

UNDETERMINED = "und"
HASH_BITS = 17
NGRAM_LETTERS = 3
AFFIX_LETTERS = 4
LEXICON_WORDS = 300

SEQUENCE_WORDS = 48
SEQUENCES_PER_STEP = 48
MEAN_RUN_WORDS = 16
LEARNING_RATE = 0.2

_CHUNK_BYTES_TIMES_LANGUAGES = 12 << 20
_HASH_FACTOR = np.uint32(0x9E3779B1)
_PREFIX = np.uint32(0x2545F491)
_SUFFIX = np.uint32(0x5851F42D)


def _split_words(texts: list[str]) -> Words:
    lowered = unicode_lower(to_code_points(texts))
    return Words(
        lowered, is_in_category(lowered, CharCategory.LETTER | CharCategory.MARK)
    )


def _hash_bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ hashes >> 15) * _HASH_FACTOR >> 32 - HASH_BITS).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters. `weights` has one row per language: the hashed features, then one feature per lexicon."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, vocabulary: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word ids, feature ids) for each feature family."""
        starts = vocabulary.offsets[:-1]
        ends = vocabulary.offsets[1:]
        remaining_letters = ends[vocabulary.owners] - np.arange(len(vocabulary.values))
        hashes = np.ones(len(vocabulary.values), np.uint32)
        for width in range(1, max(NGRAM_LETTERS, AFFIX_LETTERS) + 1):
            hashes = hashes * _HASH_FACTOR + np.roll(vocabulary.values, 1 - width)
            if width <= NGRAM_LETTERS:
                in_bounds = remaining_letters >= width
                yield vocabulary.owners[in_bounds], _hash_bucket(hashes[in_bounds])
            word_ids = np.flatnonzero(vocabulary.lengths >= width)
            yield word_ids, _hash_bucket(hashes[starts[word_ids]] ^ _PREFIX)
            yield word_ids, _hash_bucket(hashes[ends[word_ids] - width] ^ _SUFFIX)
        for lexicon_id, lexicon in enumerate(self.lexicons):
            word_ids = np.flatnonzero(pc.is_in(vocabulary.to_binary(), lexicon))
            yield word_ids, np.full(len(word_ids), 2**HASH_BITS + lexicon_id)

    def word_scores(self, vocabulary: Ragged) -> np.ndarray:
        scores = np.zeros((len(self.languages), len(vocabulary)), np.float32)
        for word_ids, feature_ids in self.features(vocabulary):
            for language_scores, weights in zip(scores, self.weights):
                language_scores += np.bincount(
                    word_ids, weights.take(feature_ids), len(vocabulary)
                )
        return np.ascontiguousarray(scores.T)


def _sample_training_positions(
    words_by_language: Ragged, rng: np.random.Generator
) -> np.ndarray:
    """Sample word positions for one training step by concatenating spans of random length and language."""
    num_words = SEQUENCES_PER_STEP * SEQUENCE_WORDS
    span_lengths = np.bincount(np.cumsum(rng.random(num_words) < 1 / MEAN_RUN_WORDS))
    language_ids = rng.integers(len(words_by_language), size=len(span_lengths))
    relative_positions = concat_ranges(
        rng.integers(words_by_language.lengths[language_ids]), span_lengths
    )
    language_ids = language_ids.repeat(span_lengths)
    return (
        words_by_language.offsets[language_ids]
        + relative_positions % words_by_language.lengths[language_ids]
    )


def _gradients(
    model: LanguageModel, vocabulary: Ragged, codes: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the sequence log-likelihood gradients (observed minus expected counts) for weights and transitions."""
    unique_codes, codes = np.unique(codes, return_inverse=True)
    vocabulary = vocabulary.take(unique_codes)
    sequences = Ragged(
        model.word_scores(vocabulary)[codes],
        np.arange(0, len(codes) + 1, SEQUENCE_WORDS),
    )
    marginals, expected_transitions = forward_backward(sequences, model.transitions)

    residuals = np.zeros((len(vocabulary), len(model.languages)))
    np.add.at(residuals, codes, np.eye(len(model.languages))[labels] - marginals)
    word_ids, feature_ids = map(np.concatenate, zip(*model.features(vocabulary)))
    weight_gradients = [
        np.bincount(feature_ids, column[word_ids], model.weights.shape[1])
        for column in residuals.T
    ]

    observed_transitions = np.zeros_like(expected_transitions)
    label_sequences = labels.reshape(-1, SEQUENCE_WORDS)
    np.add.at(
        observed_transitions, (label_sequences[:, :-1], label_sequences[:, 1:]), 1
    )
    return [
        np.array(weight_gradients, np.float32),
        observed_transitions - expected_transitions,
    ]


def _fit(
    languages: list[str],
    words_by_language: Ragged,
    vocabulary: Ragged,
    steps: int,
    seed: int,
) -> LanguageModel:
    """Maximize the conditional likelihood with AdaGrad. `words_by_language` holds each language's sampled words."""
    lexicons = []
    for codes in np.split(words_by_language.values, words_by_language.offsets[1:-1]):
        unique_codes, counts = np.unique(codes, return_counts=True)
        most_frequent = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
        lexicons.append(
            vocabulary.take(
                unique_codes[most_frequent[counts[most_frequent] > 1]]
            ).to_binary()
        )
    num_languages = len(languages)
    parameters = np.zeros(
        (num_languages, 2**HASH_BITS + num_languages), np.float32
    ), np.zeros((num_languages, num_languages))
    model = LanguageModel(languages, lexicons, *parameters)

    rng = np.random.default_rng(seed)
    accumulators = [np.ones_like(parameter) for parameter in parameters]
    for _ in range(steps if num_languages > 1 else 0):
        positions = _sample_training_positions(words_by_language, rng)
        gradients = _gradients(
            model,
            vocabulary,
            words_by_language.values[positions],
            words_by_language.owners[positions],
        )
        for parameter, accumulator, gradient in zip(
            parameters, accumulators, gradients
        ):
            accumulator += gradient**2
            parameter += LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model


def train_language_model(
    docs: DataFrame,
    sample_size: int = 2000,
    excerpt_chars: int = 1500,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on at most `sample_size` documents, balanced across the values of `lang`.

    Each document contributes an excerpt of at most `excerpt_chars` from a random offset, which bounds memory use
    during training. Rows with no `lang` or no letters are ignored; if no rows remain, the model has no languages.
    """
    start = (
        deterministic_uniform(seed + 1, "doc_id")
        * F.greatest(F.length("text") - excerpt_chars, F.lit(0))
    ).cast("int")
    labelled = docs.select(doc_id(), F.col("lang").alias("label"), sanitize_text())
    excerpted = labelled.withColumn(
        "text", F.substring("text", start + 1, excerpt_chars)
    )
    sample, _ = balanced_sample(excerpted, sample_size, seed)
    excerpts: dict[str, list[str]] = {}
    for row in sample.collect():
        if any(map(str.isalpha, row.text)):
            excerpts.setdefault(row.label, []).append(row.text)
    languages = sorted(excerpts)
    return _fit(
        languages,
        *_split_words([" ".join(excerpts[language]) for language in languages]).coded(),
        steps,
        seed,
    )


def _language_spans(
    words: Words, labels: np.ndarray, label_names: pa.Array
) -> pa.Array:
    """Group each text's consecutive words with the same label into spans of code point offsets."""
    text_indices = words.by_text.owners
    first_words = np.flatnonzero(
        np.diff(text_indices * len(label_names) + labels, prepend=-1)
    )
    last_words = np.append(first_words, len(labels))[1:] - 1
    text_offsets = words.texts.offsets[text_indices[first_words]]
    fields = [
        words.starts[first_words] - text_offsets,
        words.ends[last_words] - text_offsets,
        label_names.take(labels[first_words]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return pa.ListArray.from_arrays(
        np.searchsorted(first_words, words.by_text.offsets), spans
    )


def _label_chunk(chunk: pa.RecordBatch, shared: Broadcast) -> Columns:
    model: LanguageModel = shared.value
    words = _split_words(chunk["text"].to_pylist())
    codes, vocabulary = words.coded()
    scores = codes.holding(model.word_scores(vocabulary).take(codes.values, axis=0))
    marginals, _ = forward_backward(scores, model.transitions)

    letter_counts = (
        vocabulary.holding(is_in_category(vocabulary, CharCategory.LETTER))
        .sums()
        .astype(np.float32)
    )
    votes = codes.holding(marginals * letter_counts.take(codes.values)[:, None]).sums()
    label_names = pa.array([*model.languages, UNDETERMINED])
    return {
        "doc_id": chunk["doc_id"],
        "lang": label_names.take(
            np.where(votes.any(axis=1), votes.argmax(axis=1), len(model.languages))
        ),
        "score": votes.max(axis=1)
        / np.maximum(votes.sum(axis=1), np.finfo(float).tiny),
        "spans": _language_spans(words, marginals.argmax(axis=1), label_names),
    }


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label each word's language and return one row per input row with `doc_id`, `lang`, `score` and `spans`.

    `lang` is the language with the largest expected share of letters, and `score` is that share. `spans` lists the
    single-language spans as `start` and exclusive `end` code point offsets. The result is 'und' with score 0 if the
    text is null or has no letters, or if the model has no languages. Ties go to the first language in code point
    order.
    """
    spans_type = "array<struct<start bigint, end bigint, lang string>>"
    if not model.languages:
        return docs.select(doc_id()).withColumns(
            {
                "lang": F.lit(UNDETERMINED),
                "score": F.lit(0.0),
                "spans": F.array().cast(spans_type),
            }
        )
    label_chunk = partial(
        _label_chunk, shared=docs.sparkSession.sparkContext.broadcast(model)
    )
    chunk_bytes = _CHUNK_BYTES_TIMES_LANGUAGES // max(len(model.languages), 4)
    schema = f"doc_id bigint, lang string, score double, spans {spans_type}"
    return map_chunks(
        docs.select(doc_id(), sanitize_text()), label_chunk, schema, chunk_bytes
    )
