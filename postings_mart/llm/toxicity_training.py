"""Train a toxicity model on documents labelled toxic or clean.

Training makes three passes over a bounded sample: select the terms and stems that indicate toxicity, estimate
their weights per edit distance, and jointly fit the cue factors and logistic regression. Term selection and
weighting exclude quoted and reported mentions, so clean texts that discuss an insult do not dilute its weight.
Counts are aggregated in Spark; only bounded summaries are collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from postings_mart.llm.common.arrays import total
from postings_mart.llm.common.documents import balanced_sample, doc_id, sanitize_text
from postings_mart.llm.common.tasks import Columns, map_chunks
from postings_mart.llm.common.words import from_code_points
from postings_mart.llm.fuzzy_lexicon import (
    MAX_EDITS,
    MAX_TERM_LETTERS,
    FuzzyLexicon,
    Term,
)
from postings_mart.llm.toxicity import (
    CUES,
    ToxicityModel,
    context_cues,
    build_features,
    score_toxicity,
    tokenize_words,
)
from postings_mart.sources.scratch import materialize, released_afterwards

MIN_TERM_LETTERS = 3
# A term must be this many times as frequent in toxic text, with a log-likelihood ratio above MIN_GAIN.
MIN_RATIO = 3
MIN_GAIN = 8
MAX_CANDIDATES = 20_000
MAX_ORDINARY_WORDS = 20_000
# Priors: the frequency multiplier per edit, and the toxic-to-clean frequency ratio of caller-supplied terms.
MISSPELLING_RATE = 0.2
GIVEN_TERM_RATIO = 200
PRIOR_COEFFICIENTS = (-5.0, 1.5, 1.5)
PRIOR_PRECISION = 0.2
# Prior cue factors, retained for cues absent from the sample, and their precision in log space.
PRIOR_CUE_FACTORS = {"quoted": 0.15, "reported": 0.3, "addressed": 1.5}
CUE_PRECISION = 1.0

_WORD_END = " "
# A context is a combination of cues, identified by a bitmask.
_CUES_OF_CONTEXT = np.arange(2 ** len(CUES))[:, None] >> np.arange(len(CUES)) & 1


def _word_contexts(chunk: pa.RecordBatch) -> Columns:
    words, codes, vocabulary = tokenize_words(chunk["text"].to_pylist())
    vocab_strings = from_code_points(vocabulary)
    word_hashes = pd.util.hash_array(
        vocab_strings.to_numpy(zero_copy_only=False), categorize=False
    )[codes.values]
    context_hashes = np.zeros_like(word_hashes)
    bigram_starts = codes.window_starts(2).values
    context_hashes[bigram_starts] += word_hashes[bigram_starts + 1]
    context_hashes[bigram_starts + 1] += word_hashes[bigram_starts] >> 32
    cues = context_cues(words, codes, vocabulary, np.arange(len(codes.values)))
    is_direct_use = ~(cues["quoted"] | cues["reported"])
    return {
        "word": vocab_strings.take(codes.values[is_direct_use]),
        "context": context_hashes[is_direct_use].astype(np.int32),
        "toxic": chunk["toxic"].take(codes.owners[is_direct_use]),
    }


def _select_informative_terms(candidates: Sequence[Row]) -> list[Term]:
    """Select either each stem or its descendants in the prefix tree, maximizing gain with a per-term penalty."""
    gains = {row.key: row.gain - MIN_GAIN for row in candidates}
    prefixes = {key[:length] for key in gains for length in range(1, len(key) + 1)}
    subtree_gain = defaultdict(float)
    subtree_keys = defaultdict(list)
    for key in sorted(prefixes, reverse=True):
        use_prefix = gains.get(key, 0) > subtree_gain[key] + 1e-6
        subtree_gain[key[:-1]] += gains[key] if use_prefix else subtree_gain[key]
        subtree_keys[key[:-1]] += [key] if use_prefix else subtree_keys[key]
    selected_keys = sorted(subtree_keys[""], key=lambda key: (-gains[key], key))
    return [
        Term(key.removesuffix(_WORD_END), not key.endswith(_WORD_END))
        for key in selected_keys
    ]


def learn_terms(sample_df: DataFrame) -> list[Term]:
    """Return the words and stems that are strongly overrepresented in `toxic` rows, in descending order of gain.

    Occurrences are deduplicated by their neighbouring words so duplicates and boilerplate do not inflate counts.
    """
    contexts_df = map_chunks(
        sample_df, _word_contexts, "word string, context int, toxic boolean"
    ).distinct()
    count_exprs = F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias(
        "clean"
    )
    word_counts_df = materialize(contexts_df.groupBy("word").agg(*count_exprs))
    total_toxic, total_clean = word_counts_df.agg(
        F.sum("toxic"), F.sum("clean")
    ).first()
    if not total_toxic or not total_clean:
        return []

    terminated_word = F.concat(F.col("word"), F.lit(_WORD_END))
    lengths = F.sequence(
        F.lit(MIN_TERM_LETTERS),
        F.least(F.length(terminated_word), F.lit(MAX_TERM_LETTERS)),
    )
    prefixes_df = (
        word_counts_df.where(F.length("word") >= MIN_TERM_LETTERS)
        .withColumn("length", F.explode(lengths))
        .groupBy(F.left(terminated_word, "length").alias("key"))
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    share = toxic / (toxic + clean)
    min_share = MIN_RATIO * total_toxic / (MIN_RATIO * total_toxic + total_clean)
    gain = toxic * F.log(share / min_share) + F.coalesce(
        clean * F.log((1 - share) / (1 - min_share)), F.lit(0)
    )
    candidates_df = (
        prefixes_df.where(share > min_share)
        .select("key", gain.alias("gain"))
        .where(F.col("gain") > MIN_GAIN)
    )
    return _select_informative_terms(
        candidates_df.orderBy(F.desc("gain"), "key").limit(MAX_CANDIDATES).collect()
    )


def _score_sample(sample_df: DataFrame, model: ToxicityModel) -> DataFrame:
    toxic_df, clean_df = (
        score_toxicity(sample_df.where(F.col("toxic") == label), model)
        for label in (True, False)
    )
    return toxic_df.withColumn("toxic", F.lit(True)).union(
        clean_df.withColumn("toxic", F.lit(False))
    )


def _fit_term_weights(
    sample_df: DataFrame, model: ToxicityModel, seed_terms: Sequence[Term]
) -> ToxicityModel:
    """Allowlist spelling variants that are common in clean text and weight the rest by log frequency ratio."""
    scored_df = materialize(_score_sample(sample_df, model))
    word_totals = dict(scored_df.groupBy("toxic").sum("n_words").collect())
    size_ratio = (word_totals.get(True, 0) + 1) / (word_totals.get(False, 0) + 1)
    variants_df = (
        scored_df.select("doc_id", "toxic", F.inline("mentions"))
        .where("NOT quoted AND NOT reported")
        .dropDuplicates(["doc_id", "toxic", "word", "term", "edits"])
        .groupBy("word", "term", "edits")
        .agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("clean"),
        )
    )
    variants_df = materialize(variants_df)
    benign_df = variants_df.where(
        (F.col("clean") > 1)
        & (F.col("toxic") < MIN_RATIO * size_ratio * F.col("clean"))
    )
    allowlist_df = (
        benign_df.orderBy(F.desc("clean"), "word")
        .limit(MAX_ORDINARY_WORDS)
        .select("word")
    )
    counts_df = (
        variants_df.join(F.broadcast(allowlist_df), "word", "left_anti")
        .groupBy("term", "edits")
        .sum("toxic", "clean")
    )
    term_counts = defaultdict(
        lambda: (0, 0),
        {(term, edits): counts for term, edits, *counts in counts_df.collect()},
    )

    weights = np.zeros_like(model.weights)
    for term_index, term in enumerate(model.lexicon.terms):
        exact_count = term_counts[str(term), 0][0] + (
            GIVEN_TERM_RATIO * size_ratio / 2 if term in seed_terms else 0
        )
        for edits in range(term.max_edits + 1):
            toxic_count, clean_count = term_counts[str(term), edits]
            ratio = (
                max(toxic_count, exact_count * MISSPELLING_RATE**edits)
                / size_ratio
                / (clean_count + 0.5)
            )
            weights[term_index, edits] = math.log(max(ratio / MIN_RATIO, 1))
    return replace(
        model, weights=weights, ordinary=[row.word for row in allowlist_df.collect()]
    )


def _weight_by_context() -> Column:
    """Return an array column with the total weight of a document's `mentions` per context."""

    def sum_weights(context: Column) -> Column:
        def weight_or_zero(mention: Column) -> Column:
            bitmask = sum(
                mention[cue].cast("int") * 2**bit for bit, cue in enumerate(CUES)
            )
            return F.when(bitmask == context, mention["weight"]).otherwise(0.0)

        return total(F.transform("mentions", weight_or_zero))

    return F.transform(
        F.sequence(F.lit(0), F.lit(len(_CUES_OF_CONTEXT) - 1)), sum_weights
    )


def _logistic_fit(
    context_weights: np.ndarray,
    n_words: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[np.ndarray, dict[str, float]]:
    """Fit the coefficients and cue factors of a weighted logistic regression using damped Gauss-Newton steps.

    Parameters are fitted as offsets from the priors, which keep them finite under perfect class separation.
    """
    prior_factors = np.array([PRIOR_CUE_FACTORS[cue] for cue in CUES])
    precision = np.diag(
        [PRIOR_PRECISION] * len(PRIOR_COEFFICIENTS) + [CUE_PRECISION] * len(CUES)
    )

    def apply_deltas(deltas: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return PRIOR_COEFFICIENTS + deltas[: -len(CUES)], prior_factors * np.exp(
            deltas[-len(CUES) :]
        )

    deltas = np.zeros(len(precision))
    for _ in range(100):
        coefficients, factors = apply_deltas(deltas)
        context_evidence = context_weights * np.prod(factors**_CUES_OF_CONTEXT, axis=1)
        features = build_features(context_evidence.sum(axis=1), n_words)
        slopes = (
            (build_features(context_evidence.sum(axis=1) + 1e-6, n_words) - features)
            @ coefficients
            / 1e-6
        )
        jacobian = np.column_stack(
            [features, slopes[:, None] * (context_evidence @ _CUES_OF_CONTEXT)]
        )
        probs = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = jacobian.T @ (sample_weights * (probs - labels)) + precision @ deltas
        step = np.linalg.solve(
            (jacobian.T * sample_weights * probs * (1 - probs)) @ jacobian + precision,
            gradient,
        )
        deltas -= step / (1 + np.linalg.norm(step))
    coefficients, factors = apply_deltas(deltas)
    return coefficients, dict(zip(CUES, factors.tolist()))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    terms: Sequence[Term] = (),
    sample_size: int = 8000,
    seed: int = 0,
) -> ToxicityModel:
    """Train on at most `sample_size` documents, roughly balanced on the `toxic` column of `labels`.

    `terms` must be lowercase and are added to the learned terms. Scores are calibrated to the toxic rate across
    all labels. Null labels and labels with no matching document are ignored. Duplicate ids resolve to the maximum
    label and the last text in code point order. If either class is missing, nothing is learned and only `terms`
    can raise a score.
    """
    labels_df = (
        labels.where("doc_id IS NOT NULL")
        .groupBy(doc_id())
        .agg(F.expr("max(int(toxic)) > 0 AS label"))
    )
    with released_afterwards(docs.sparkSession):
        sample_ids_df, class_counts = balanced_sample(
            materialize(labels_df), sample_size, seed
        )
        texts_df = (
            docs.select(doc_id(), "text")
            .join(F.broadcast(sample_ids_df), "doc_id")
            .withColumn("text", sanitize_text())
        )
        grouped = texts_df.groupBy(
            "doc_id", F.col("label").cast("boolean").alias("toxic")
        )
        sample_df = materialize(grouped.agg(F.max("text").alias("text")))

        lexicon = FuzzyLexicon(list(dict.fromkeys([*terms, *learn_terms(sample_df)])))
        zero_weights = np.zeros((len(lexicon.terms), MAX_EDITS + 1))
        model = _fit_term_weights(
            sample_df,
            ToxicityModel(lexicon, zero_weights, [], np.zeros(3), PRIOR_CUE_FACTORS),
            terms,
        )
        train_df = _score_sample(sample_df, model).select(
            "doc_id", "toxic", "n_words", _weight_by_context().alias("by_context")
        )
        train_table = train_df.toArrow().sort_by("doc_id")

    toxic = train_table["toxic"].to_numpy()
    raw_weights = (
        np.where(toxic, class_counts.get("true", 0), class_counts.get("false", 0))
        / np.bincount(toxic)[toxic.astype(int)]
    )
    sample_weights = raw_weights * len(toxic) / max(raw_weights.sum(), 1)
    context_weights = np.reshape(
        train_table["by_context"].to_pylist(), (-1, len(_CUES_OF_CONTEXT))
    )
    coefficients, cue_factors = _logistic_fit(
        context_weights, train_table["n_words"].to_numpy(), toxic, sample_weights
    )
    return replace(model, coefficients=coefficients, cue_factors=cue_factors)
