"""Score toxicity from fuzzy lexicon matches, weighted by their surrounding context.

Each mention is weighted by its term and edit distance, then multiplied by a factor for each context cue:
inside quotation marks, near a reporting word, or near a second-person word. The score is a logistic function
of the summed evidence and its density. See `toxicity_training` for model training.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from postings_mart.llm.common.documents import doc_id, sanitize_text
from postings_mart.llm.common.ragged import Ragged, lengths_to_offsets
from postings_mart.llm.common.tasks import Columns, map_chunks
from postings_mart.llm.common.words import (
    CharCategory,
    Words,
    to_code_points,
    is_in_category,
    from_code_points,
    unicode_lower,
)
from postings_mart.llm.fuzzy_lexicon import FuzzyLexicon

# Maps leetspeak characters to the letters they replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
# Symbols treated as part of a word when they appear between two word characters.
IN_WORD_SYMBOLS = "*@$!"
QUOTATION_MARKS = "\"'«»‘’‚“”„‹›"
# Cue words for reported or discussed speech and for direct address, in English, German, French and Spanish.
REPORTING_WORDS = (
    "said says wrote writes called calls quoted quotes word term slur insult "
    "sagte schrieb nannte zitat wort dit écrit traité citation mot dijo escribió llamó cita palabra"
).split()
SECOND_PERSON_WORDS = (
    "you your yourself du dich dir dein deine tu toi vous tú usted eres".split()
)

CONTEXT_WORDS = 4
QUOTATION_WORDS = 25
CUES = ("quoted", "reported", "addressed")

_LEET_TABLE = np.array(
    [
        ord(LEET_SUBSTITUTIONS.get(chr(code_point), chr(code_point)))
        for code_point in range(0x80)
    ],
    np.uint32,
)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon and fitted parameters for toxicity scoring.

    `weights` has one row per term and one column per edit distance. `ordinary` is an allowlist of benign words
    that resemble a term. `coefficients` apply to the output of `build_features`, and `cue_factors` holds the
    mention weight multiplier for each of `CUES`.
    """

    lexicon: FuzzyLexicon
    weights: np.ndarray
    ordinary: list[str]
    coefficients: np.ndarray
    cue_factors: dict[str, float]


def build_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(evidence)),
            np.log1p(evidence),
            np.log1p(100 * evidence / (n_words + 100)),
        ]
    )


def _adjacent_flags(
    texts: Ragged, flags: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flags immediately before and after each position, or False across a text boundary."""
    prev_flags = flags.take(positions - 1, mode="clip") & ~np.isin(
        positions, texts.offsets
    )
    return prev_flags, flags.take(positions + 1, mode="clip") & ~np.isin(
        positions + 1, texts.offsets
    )


def _find_char_positions(texts: Ragged, characters: str) -> np.ndarray:
    return np.flatnonzero(
        np.isin(texts.values, to_code_points([characters]).values, kind="sort")
    )


def _collapse_repeated_letters(words: Ragged) -> Ragged:
    """Collapse runs of three or more identical letters to one, unless the run is the entire word."""
    run_starts = np.flatnonzero(np.diff(words.owners << 32 | words.values, prepend=-1))
    runs = Ragged(
        np.diff(run_starts, append=len(words.values)),
        np.searchsorted(run_starts, words.offsets),
    )
    elongated = (
        (runs.values >= 3)
        & (runs.lengths > 1)[runs.owners]
        & is_in_category(words, CharCategory.LETTER)[run_starts]
    )
    run_lengths = np.where(elongated, 1, runs.values)
    return Ragged(
        words.values[run_starts].repeat(run_lengths),
        lengths_to_offsets(run_lengths)[runs.offsets],
    )


def tokenize_words(texts: list[str]) -> tuple[Words, Ragged, Ragged]:
    """Tokenize texts and return the words, their dictionary codes and the normalized vocabulary.

    Normalization lowercases, decodes leetspeak and collapses repeated letters.
    """
    lowercased = unicode_lower(to_code_points(texts))
    is_word_char = is_in_category(
        lowercased, CharCategory.LETTER | CharCategory.MARK | CharCategory.DIGIT
    )
    symbol_positions = _find_char_positions(lowercased, IN_WORD_SYMBOLS)
    is_word_char[symbol_positions] = np.logical_and(
        *_adjacent_flags(lowercased, is_word_char, symbol_positions)
    )
    words = Words(lowercased, is_word_char)
    codes, vocabulary = words.coded()
    has_letter = (
        vocabulary.holding(is_in_category(vocabulary, CharCategory.LETTER)).sums() > 0
    )
    is_translatable = (vocabulary.values < len(_LEET_TABLE)) & has_letter[
        vocabulary.owners
    ]
    normalized = np.where(
        is_translatable,
        _LEET_TABLE.take(vocabulary.values, mode="clip"),
        vocabulary.values,
    )
    return words, codes, _collapse_repeated_letters(vocabulary.holding(normalized))


def _is_one_of(vocabulary: Ragged, word_list: list[str]) -> np.ndarray:
    return pc.is_in(
        vocabulary.to_binary(), to_code_points(word_list).to_binary()
    ).to_numpy(zero_copy_only=False)


def _has_cue_nearby(
    cues: Ragged, mentions: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    cue_positions = np.flatnonzero(cues.values)
    start = np.maximum(mentions - CONTEXT_WORDS, cues.offsets[doc_indices])
    end = np.minimum(mentions + CONTEXT_WORDS + 1, cues.offsets[doc_indices + 1])
    return np.searchsorted(cue_positions, end) > np.searchsorted(cue_positions, start)


def _is_quoted(
    words: Words, mentions: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Flag mentions whose nearest quotation marks open and close a span of at most `QUOTATION_WORDS` words."""
    quote_positions = _find_char_positions(words.texts, QUOTATION_MARKS)
    follows_word, precedes_word = _adjacent_flags(
        words.texts, words.inside, quote_positions
    )
    is_opening = ~follows_word & (
        precedes_word | (words.texts.values[quote_positions] == ord("«"))
    )
    is_apostrophe = follows_word & precedes_word
    quote_positions = np.concatenate(
        [[-1], quote_positions[~is_apostrophe], [len(words.inside)]]
    )
    is_opening = np.concatenate([[False], is_opening[~is_apostrophe], [True]])
    next_quote = np.searchsorted(quote_positions, words.starts[mentions])
    open_pos = quote_positions[next_quote - 1]
    close_pos = quote_positions[next_quote]
    in_same_text = (open_pos >= words.texts.offsets[doc_indices]) & (
        close_pos < words.texts.offsets[doc_indices + 1]
    )
    is_short = (
        np.searchsorted(words.starts, close_pos)
        - np.searchsorted(words.starts, open_pos)
        <= QUOTATION_WORDS
    )
    return (
        is_opening[next_quote - 1] & ~is_opening[next_quote] & in_same_text & is_short
    )


def context_cues(
    words: Words, codes: Ragged, vocabulary: Ragged, mentions: np.ndarray
) -> dict[str, np.ndarray]:
    """Return a mask per cue for the word positions in `mentions`. Quoted words never count as addressed."""
    doc_indices = np.searchsorted(codes.offsets, mentions, "right") - 1

    def is_near(cue_words: list[str]) -> np.ndarray:
        return _has_cue_nearby(
            codes.holding(_is_one_of(vocabulary, cue_words).take(codes.values)),
            mentions,
            doc_indices,
        )

    quoted = _is_quoted(words, mentions, doc_indices)
    return dict(
        zip(
            CUES,
            (quoted, is_near(REPORTING_WORDS), is_near(SECOND_PERSON_WORDS) & ~quoted),
        )
    )


def _score_chunk(chunk: pa.RecordBatch, shared: Broadcast) -> Columns:
    model: ToxicityModel = shared.value
    words, codes, vocabulary = tokenize_words(chunk["text"].to_pylist())
    term_indices, edits = model.lexicon.match(vocabulary)
    mentions = np.flatnonzero(
        ((term_indices >= 0) & ~_is_one_of(vocabulary, model.ordinary)).take(
            codes.values
        )
    )
    doc_indices = np.searchsorted(codes.offsets, mentions, "right") - 1
    mention_codes = codes.values[mentions]

    cues = context_cues(words, codes, vocabulary, mentions)
    context_factors = np.prod(
        [np.where(cues[cue], model.cue_factors[cue], 1.0) for cue in CUES], axis=0
    )
    weights = model.weights[term_indices[mention_codes], edits[mention_codes]]
    evidence = np.bincount(doc_indices, weights * context_factors, len(codes))

    mention_columns = {
        "start": words.starts[mentions] - words.texts.offsets[doc_indices],
        "end": words.ends[mentions] - words.texts.offsets[doc_indices],
        "word": from_code_points(vocabulary.take(mention_codes)),
        "term": pa.array(map(str, model.lexicon.terms), pa.string()).take(
            term_indices[mention_codes]
        ),
        "edits": edits[mention_codes],
        "weight": weights,
        **cues,
        "context": context_factors,
    }
    return {
        "doc_id": chunk["doc_id"],
        "n_words": codes.lengths,
        "evidence": evidence,
        "score": 0.5
        + 0.5
        * np.tanh(build_features(evidence, codes.lengths) @ model.coefficients / 2),
        "mentions": pa.ListArray.from_arrays(
            np.searchsorted(mentions, codes.offsets),
            pa.record_batch(mention_columns).to_struct_array(),
        ),
    }


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `n_words`, `evidence`, a `score` from 0 to 1 and `mentions` for each input row.

    Each mention holds its span in code points, normalized word, matched term, edit distance, weight, cues and
    combined cue factor. The score depends only on the full text; a null or empty text has zero evidence and gets
    the lowest score. No shuffle is required.
    """
    mention_type = (
        "struct<start bigint, end bigint, word string, term string, edits bigint, weight double, "
        "quoted boolean, reported boolean, addressed boolean, context double>"
    )
    schema = f"doc_id bigint, n_words bigint, evidence double, score double, mentions array<{mention_type}>"
    score = partial(
        _score_chunk, shared=docs.sparkSession.sparkContext.broadcast(model)
    )
    return map_chunks(docs.select(doc_id(), sanitize_text()), score, schema)
