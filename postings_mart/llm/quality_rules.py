"""Quality rules applied as a cascade, in the order that rejects the most documents for the least work.

A measure is a number per text, and a rule is a test on some measures. In the cascade a document leaves at the
first rule that rejects it, so a costly measure is taken only of the documents that cheaper rules let through.
The order comes from a sample. It changes the work and which rule is named, never whether a document is kept.
"""

import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from string import ascii_letters, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postings_mart.llm.common.documents import doc_id, sanitize_text
from postings_mart.llm.common.ragged import (
    Ragged,
    lengths_to_offsets,
    duplicate_indices,
)
from postings_mart.llm.common.tasks import (
    CHUNK_BYTES,
    Columns,
    iter_chunks,
    map_batches,
    map_chunks,
    ship_library,
)
from postings_mart.llm.common.words import WHITE_SPACE, Words, is_byte_in, split_at

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
SAMPLE_SIZE = 5000

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# ASCII letters, and the first byte of every other character, which in running text is nearly always a letter.
_LETTER_BYTES = ascii_letters.encode() + bytes(range(0xC0, 0x100))
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Texts:
    """A chunk of texts, split into words when a measure first asks for them."""

    def __init__(self, cells: pa.Array):
        self.cells = cells
        self.utf8 = Ragged.from_binary(cells)

    @cached_property
    def words(self) -> Words:
        return split_at(self.utf8)

    @cached_property
    def codes(self) -> Ragged:
        """Each text as a list of numbers that are equal for equal words."""
        return self.words.coded()[0]

    def count_bytes(self, members: bytes) -> np.ndarray:
        return self.utf8.holding(is_byte_in(self.utf8, members)).sums()


type Measure = Callable[[Texts], np.ndarray]


def n_words(texts: Texts) -> np.ndarray:
    """Runs of characters between ASCII white space."""
    return texts.words.by_text.lengths


def word_chars(texts: Texts) -> np.ndarray:
    """Code points in words."""
    return texts.utf8.lengths - texts.count_bytes(WHITE_SPACE + _CONTINUATION_BYTES)


def n_symbols(texts: Texts) -> np.ndarray:
    return texts.count_bytes(SYMBOLS)


def n_letters(texts: Texts) -> np.ndarray:
    return texts.count_bytes(_LETTER_BYTES)


def n_capitals(texts: Texts) -> np.ndarray:
    return texts.count_bytes(ascii_uppercase.encode())


def _split_lines_with_word_mask(texts: Texts) -> tuple[Words, np.ndarray]:
    lines = split_at(texts.utf8, b"\n")
    return lines, np.searchsorted(texts.words.starts, lines.ends) > np.searchsorted(
        texts.words.starts, lines.starts
    )


def n_lines(texts: Texts) -> np.ndarray:
    """Lines with a word."""
    lines, has_word = _split_lines_with_word_mask(texts)
    return lines.by_text.holding(has_word).sums()


def n_dup_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line."""
    lines, is_repeat = _split_lines_with_word_mask(texts)
    codes, distinct = lines.coded()
    is_repeat[
        np.unique(codes.owners * len(distinct) + codes.values, return_index=True)[1]
    ] = False
    return codes.holding(is_repeat).sums()


def n_echoes(texts: Texts) -> np.ndarray:
    """Words that equal the word before them."""
    words = texts.codes.values
    pairs = texts.codes.window_starts(2)
    return pairs.holding(words[pairs.values] == words[pairs.values + 1]).sums()


def n_repeat_words(texts: Texts) -> np.ndarray:
    """Words in windows of `REPEAT_WINDOW` words that occur twice or more in the text, the first time included."""
    words = texts.codes.values
    windows = texts.codes.window_starts(REPEAT_WINDOW)
    hashes = windows.owners.astype(np.uint64)
    for place in range(REPEAT_WINDOW):
        hashes = hashes * _HASH_FACTOR + words[place:].view(np.uint32)[windows.values]
    # Hashes only name the suspects, which are then compared word for word.
    suspects = duplicate_indices(hashes)
    places = windows.values[suspects, None] + np.arange(REPEAT_WINDOW)
    spelled = np.column_stack([windows.owners[suspects], words[places]])
    same, _ = Ragged(
        spelled.reshape(-1),
        lengths_to_offsets(np.full(len(suspects), REPEAT_WINDOW + 1)),
    ).distinct()
    covered = np.zeros(len(words), bool)
    covered[places[duplicate_indices(same)]] = True
    return texts.codes.holding(covered).sums()


@dataclass(frozen=True)
class Rule:
    """`rejects` takes an array for each of the `measures` and says which documents fail."""

    name: str
    measures: tuple[Measure, ...]
    rejects: Callable[..., np.ndarray]


# After the rules for web text of Rae et al. (2021), with limits that also let short clean texts through.
TOO_SHORT = Rule("too_short", (n_words,), lambda words: words < 10)
REPETITIVE = Rule(
    "repetitive",
    (n_repeat_words, n_words),
    lambda repeats, words: 100 * repeats > 20 * words,
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "symbols",
        (n_symbols, n_words),
        lambda symbols, words: (symbols > 3) & (10 * symbols > words),
    ),
    Rule(
        "word_length",
        (word_chars, n_words),
        lambda chars, words: (chars < 2 * words) | (chars > 15 * words),
    ),
    Rule(
        "few_letters",
        (n_letters, word_chars),
        lambda letters, chars: 100 * letters < 30 * chars,
    ),
    Rule(
        "shouting",
        (n_capitals, n_letters),
        lambda capitals, letters: 2 * capitals > letters,
    ),
    Rule(
        "repeated_lines",
        (n_dup_lines, n_lines),
        lambda repeats, lines: 2 * repeats > lines,
    ),
    Rule(
        "echoes", (n_echoes, n_words), lambda echoes, words: 100 * echoes > 30 * words
    ),
)


@dataclass(frozen=True)
class Profile:
    """What a sample showed: the CPU seconds of each measure, and how many documents failed which set of rules."""

    seconds: Mapping[str, float]
    failures: Mapping[frozenset[str], int]


def _try_rules(
    batches: Iterator[pa.RecordBatch], rules: Sequence[Rule]
) -> Iterator[Columns]:
    seconds, failures = Counter(), Counter()
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        taken = {}
        for measure in dict.fromkeys(
            measure for rule in rules for measure in rule.measures
        ):
            began = time.thread_time()
            taken[measure] = measure(Texts(chunk["text"]))
            seconds[measure.__name__] += time.thread_time() - began
        verdicts = zip(
            *(rule.rejects(*map(taken.get, rule.measures)) for rule in rules)
        )
        failures.update(
            tuple(rule.name for rule, failed in zip(rules, row) if failed)
            for row in verdicts
        )
    yield {"measure": list(seconds), "amount": list(seconds.values())}
    yield {"failed": list(failures), "amount": list(failures.values())}


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> Profile:
    """Try every rule on about `sample_size` documents. Only totals leave the executors."""
    sample = docs.sample(min(sample_size / max(docs.count(), 1), 1.0), seed).select(
        sanitize_text()
    )
    tried = map_batches(
        sample,
        partial(_try_rules, rules=rules),
        "measure string, failed array<string>, amount double",
    )
    totals = tried.groupBy("measure", "failed").sum("amount").collect()
    return Profile(
        {measure: amount for measure, _, amount in totals if measure},
        {
            frozenset(failed): int(amount)
            for measure, failed, amount in totals
            if not measure
        },
    )


def order_rules_by_efficiency(
    rules: Sequence[Rule], profile: Profile, taken: Sequence[Measure] = ()
) -> list[Rule]:
    """Repeatedly take the rule with the most rejections per second (Munagala et al., 2005).

    Only the sampled documents that earlier rules let through count, and only the measures that neither those
    rules nor `taken` have paid for. Of rules that reject nothing more, the cheapest goes first.
    """
    waiting, ordered, paid, surviving = (
        list(rules),
        [],
        set(taken),
        dict(profile.failures),
    )

    def merit(rule: Rule) -> tuple[float, float]:
        cost = (
            sum(
                profile.seconds.get(measure.__name__, 0)
                for measure in set(rule.measures) - paid
            )
            + 1e-9
        )
        return (
            sum(count for failed, count in surviving.items() if rule.name in failed)
            / cost,
            -cost,
        )

    while waiting:
        best = max(waiting, key=merit)
        waiting.remove(best)
        ordered.append(best)
        paid.update(best.measures)
        surviving = {
            failed: count
            for failed, count in surviving.items()
            if best.name not in failed
        }
    return ordered


def first_rejection(
    texts: Texts, ordered: Sequence[Rule], taken: Mapping[Measure, np.ndarray]
) -> pa.Array:
    """The name of the first rule that rejects each text, or null. `taken` has measures known for all of them."""
    verdicts = np.full(len(texts.cells), None)
    alive, known = np.arange(len(verdicts)), dict(taken)
    for rule in ordered:
        known |= {
            measure: measure(texts) for measure in rule.measures if measure not in known
        }
        failed = rule.rejects(*map(known.get, rule.measures))
        if failed.any():
            verdicts[alive[failed]] = rule.name
            alive, texts = alive[~failed], Texts(texts.cells.filter(~failed))
            known = {measure: values[~failed] for measure, values in known.items()}
    return pa.array(verdicts, pa.string())


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[Measure] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """One row per document: `doc_id`, a column per `report` measure, and `rejected_by`, null if it passes.

    Every row is judged by its own whole text, whatever its id and however often it occurs. All measures of a
    null or empty text are 0, which the default rules reject as too short. About `sample_size` documents decide
    the order of the rules.
    """
    ordered = order_rules_by_efficiency(
        rules, profile_rules(docs, rules, sample_size), report
    )

    def work(chunk: pa.RecordBatch) -> Columns:
        texts = Texts(chunk["text"])
        taken = {measure: measure(texts) for measure in report}
        named = {measure.__name__: values for measure, values in taken.items()}
        return {
            "doc_id": chunk["doc_id"],
            **named,
            "rejected_by": first_rejection(texts, ordered, taken),
        }

    columns = [
        "doc_id bigint",
        *(f"{measure.__name__} bigint" for measure in report),
        "rejected_by string",
    ]
    return map_chunks(docs.select(doc_id(), sanitize_text()), work, ", ".join(columns))


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """The rows that pass in `judge_quality`, with all their columns. Nothing is shuffled."""
    ordered = order_rules_by_efficiency(rules, profile_rules(docs, rules, sample_size))
    ship_library(docs.sparkSession)

    @F.arrow_udf("boolean")
    def passes(cells: pa.Array) -> pa.Array:
        parts = iter_chunks([pa.record_batch({"text": cells})], CHUNK_BYTES)
        return pa.concat_arrays(
            [
                first_rejection(Texts(part["text"]), ordered, {}).is_null()
                for part in parts
            ]
        )

    return docs.filter(passes(sanitize_text()))
