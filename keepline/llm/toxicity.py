"""Toxicity scoring with a weighted finite-state clause grammar, plus a lexicon and calibration learned from labels."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cache, partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    expr,
    flatten,
    left,
    length,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from keepline.llm.batches import apply_text_udf
from keepline.llm.columns import sanitize_text
from keepline.llm.toxic_grammar import ENGLISH_WORDS, OTHER, TRIGGERS, Grammar
from keepline.llm.transducers import Transducer
from keepline.operators.ordering import number_rows_single_partition
from keepline.sources.workspace import Scratch

CLAUSES_TYPE = "array<struct<start: bigint, end: bigint, weight: double>>"
_ARROW_CLAUSES = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "weight": pa.float64()})
)

_CLAUSE = regex.compile(r"[^.!?;\n]+")
_TOKEN = regex.compile(r"""[\p{L}\p{M}]+(?:'\p{L}+)?|["“”„«»,:]""")

# A learned insult is either a whole word or a stem of one of these lengths with a trailing "*" to match inflections.
STEM_LENGTHS = range(10, 3, -1)
MAX_CANDIDATES = 20_000

# Significance threshold for candidates. With this many entries, some correlate with the toxic label by chance.
MIN_LOG_LIKELIHOOD_RATIO = 11.0

# Insults are selected under a noisy-OR model. MISS_RATE is the probability that a plain insult fails to make a text
# toxic, and LEAK_RATE that a text is toxic without any. An entry must improve the log-likelihood by at least MIN_GAIN.
MISS_RATE = 0.3
LEAK_RATE = 0.05
MIN_GAIN = 2.0

# L2 regularisation strength that shrinks the fitted intercept and slope towards their initial values.
SCALE_PRIOR = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with English defaults. ``fit`` learns more insults from labels and recalibrates the scores.

    ``words`` maps each class to its whitespace-separated words, and ``learned_insults`` maps each learned entry to its
    class. A text with total clause weight w has log-odds ``intercept + slope * ln(1 + w)``.
    """

    grammar: Grammar = Grammar()
    words: Mapping[str, str] = field(default_factory=ENGLISH_WORDS.copy)
    learned_insults: Mapping[str, str] = field(default_factory=dict)
    intercept: float = -3.0
    slope: float = 5.0

    def clauses(self, text: Column | str) -> Column:
        """Return all clauses that match the grammar, with their weights. Null or empty text has no matches.

        ``start`` and ``end`` are zero-based code point offsets, with ``end`` exclusive. Each row is processed
        independently, without a shuffle, in time linear in its length. Duplicate rows give identical results, other
        columns are ignored, and empty input gives an empty result.
        """
        return apply_text_udf(
            partial(
                _match_clauses, lexicon=self._lexicon(), machine=self.grammar.machine()
            ),
            CLAUSES_TYPE,
            text,
        )

    def score(self, clauses: Column | str) -> Column:
        """Return the probability that a text with these ``clauses`` is toxic; small but nonzero if there are none."""
        return 1 / (1 + exp(-self.intercept - self.slope * _log_total_weight(clauses)))

    def fit(
        self,
        documents: DataFrame,
        labels: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
        max_rows: int = 20_000,
    ) -> Self:
        """Fit on at most ``max_rows`` documents labelled 0 or 1 in ``labels``, sampled by a hash of the key.

        Null keys and labels are ignored, texts are deduplicated, and conflicting labels resolve to toxic. If no
        document is labelled, the model is unchanged. Ties between entries are broken in favour of the most specific.
        """
        valid_labels = labels.select(
            col(key).alias("key"), col(label).cast("int").alias("toxic")
        ).dropna()
        sampled_labels = (
            valid_labels.groupBy("key")
            .agg(F.max("toxic").alias("toxic"))
            .orderBy(xxhash64("key"))
            .limit(max_rows)
        )
        texts = documents.select(
            col(key).alias("key"), sanitize_text(text).alias("text")
        )
        with Scratch(documents.sparkSession, "toxicity") as scratch:
            labelled = texts.join(broadcast(sampled_labels), "key")
            sample = scratch.table(
                labelled.groupBy("text").agg((F.max("toxic") > 0).alias("toxic"))
            )
            model = replace(
                self,
                learned_insults={
                    **self.learned_insults,
                    **self._new_insults(sample, scratch),
                },
            )
            return model._rescaled(sample)

    def _lexicon(self) -> dict[str, str]:
        seed_lexicon = {
            word: word_class
            for word_class, words in self.words.items()
            for word in words.split()
        }
        return {**self.learned_insults, **seed_lexicon}

    def _new_insults(self, sample: DataFrame, scratch: Scratch) -> dict[str, str]:
        """Count words and stems by label in Spark, then select new insults from those found mostly in toxic texts."""
        words = scratch.table(
            sample.select(
                "toxic",
                apply_text_udf(_extract_word_sets, "array<string>", "text").alias(
                    "words"
                ),
            )
        )
        weights = self.grammar.insult_weights
        known_weights = {
            entry: weights[word_class]
            for entry, word_class in self._lexicon().items()
            if word_class in weights
        }
        toxic_rate = words.selectExpr(
            "(1 + sum(int(toxic) * size(words))) / (2 + sum(size(words)))"
        ).scalar()
        by_word = words.select("toxic", explode("words").alias("word")).groupBy("word")
        top_entries = (
            by_word.agg(
                count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean")
            )
            .select(
                explode(_candidate_entries(col("word"))).alias("entry"),
                "toxic",
                "clean",
            )
            .groupBy("entry")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .withColumn("known", col("entry").isin(list(known_weights)))
            .filter(
                col("known")
                | (
                    expr("toxic > clean")
                    & (_log_likelihood_ratio(toxic_rate) >= MIN_LOG_LIKELIHOOD_RATIO)
                )
            )
            .orderBy(desc("known"), desc("toxic"), "entry")
            .limit(MAX_CANDIDATES)
        )
        specificity_order = [
            col("entry").endswith("*"),
            length("entry").desc(),
            "entry",
        ]
        candidates = scratch.table(
            number_rows_single_partition(top_entries, specificity_order, "number")
        )
        entries = explode(flatten(transform("words", _candidate_entries))).alias(
            "entry"
        )
        hits = (
            words.filter("toxic")
            .withColumn("text", monotonically_increasing_id())
            .select("text", entries)
        )
        hits = (
            hits.join(broadcast(candidates), "entry").groupBy("text", "number").count()
        )
        return _select_insults(
            candidates.toArrow().sort_by("number"),
            hits.toArrow(),
            known_weights,
            weights,
        )

    def _rescaled(self, sample: DataFrame) -> Self:
        """Recalibrate by logistic regression on the log total weight, using damped Newton steps on its histogram."""
        matched = sample.select("toxic", self.clauses("text").alias("clauses"))
        histogram = (
            matched.groupBy(_log_total_weight("clauses"))
            .agg(count("*"), count_if("toxic"))
            .collect()
        )
        log_weights, counts, toxic_counts = (
            np.array(sorted(histogram), dtype=float).reshape(-1, 3).T
        )
        design = np.stack([np.ones_like(log_weights), log_weights])
        coefficients = prior = np.array([self.intercept, self.slope])
        for _ in range(100):
            probs = (1 + np.tanh(coefficients @ design / 2)) / 2
            gradient = design @ (counts * probs - toxic_counts) + SCALE_PRIOR * (
                coefficients - prior
            )
            hessian = (
                design * counts * probs * (1 - probs)
            ) @ design.T + SCALE_PRIOR * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            coefficients = coefficients - step / max(1.0, np.linalg.norm(step))
        return replace(
            self, intercept=float(coefficients[0]), slope=float(coefficients[1])
        )


def _log_total_weight(clauses: Column | str) -> Column:
    return log1p(
        aggregate(clauses, lit(0.0), lambda total, clause: total + clause["weight"])
    )


def _log_likelihood_ratio(toxic_rate: Column) -> Column:
    """Return the log-likelihood ratio of an entry's ``toxic`` and ``clean`` counts against the overall base rate."""
    total = col("toxic") + col("clean")
    base_rates = {"toxic": toxic_rate, "clean": 1 - toxic_rate}
    return sum(
        zeroifnull(col(name) * log(col(name) / (total * rate)))
        for name, rate in base_rates.items()
    )


def _candidate_entries(word: Column) -> Column:
    """Return the lexicon entries that would match ``word``: the word itself and its wildcard stems."""
    stems = [
        when(length(word) > size, concat(left(word, lit(size)), lit("*")))
        for size in STEM_LENGTHS
    ]
    return array_compact(array(word, *stems))


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace curly apostrophes with ASCII ones, preserving character offsets."""
    return pc.replace_substring(pc.utf8_lower(texts), "’", "'")


def _extract_word_sets(texts: pa.Array) -> pa.Array:
    return pa.array(
        [set(_TOKEN.findall(text)) for text in _normalise_texts(texts).to_pylist()],
        pa.list_(pa.string()),
    )


def _match_clauses(
    texts: pa.Array, lexicon: Mapping[str, str], machine: Transducer
) -> pa.Array:
    @cache
    def classify_word(word: str) -> str:
        entries = (
            word,
            *(f"{word[:size]}*" for size in STEM_LENGTHS if size < len(word)),
        )
        return next((lexicon[entry] for entry in entries if entry in lexicon), OTHER)

    def iter_matches(text: str) -> Iterator[tuple[int, int, float]]:
        for clause in _CLAUSE.finditer(text):
            classes = list(map(classify_word, _TOKEN.findall(clause[0])))
            if not TRIGGERS.isdisjoint(classes) and (weight := machine.weigh(classes)):
                yield *clause.span(), weight

    # Prefilter with one vectorised search for trigger words, so most texts skip clause matching.
    texts = _normalise_texts(texts)
    pattern = "|".join(
        re.escape(entry.rstrip("*"))
        for entry, word_class in lexicon.items()
        if word_class in TRIGGERS
    )
    candidate_texts = pc.if_else(pc.match_substring_regex(texts, pattern), texts, "")
    return pa.array(
        [list(iter_matches(text)) for text in candidate_texts.to_pylist()],
        _ARROW_CLAUSES,
    )


def _select_insults(
    candidates: pa.Table,
    hits: pa.Table,
    known_weights: Mapping[str, float],
    class_weights: Mapping[str, float],
) -> dict[str, str]:
    """Greedily select the entry and class with the highest log-likelihood gain, given those already selected.

    A benign word in a heavily duplicated toxic text gains little once that text's real insults are known. Entries that
    overlap a selected entry are excluded to avoid double-counting the same words.
    """
    text_ids = np.unique(hits["text"].to_numpy(), return_inverse=True)[1]
    entry_ids = hits["number"].to_numpy() - 1
    counts = hits["count"].to_numpy()
    entries = candidates["entry"].to_pylist()
    clean_hits = candidates["clean"].to_numpy()
    weights = np.array([known_weights.get(entry, 0.0) for entry in entries])
    excluded = np.array(
        [
            any(_entries_overlap(entry, known) for known in known_weights)
            for entry in entries
        ],
        dtype=bool,
    )

    def compute_gains(totals: np.ndarray, weight: float) -> np.ndarray:
        before, after = (
            np.log1p(-(1 - LEAK_RATE) * MISS_RATE**total)
            for total in (totals, totals + weight * counts)
        )
        gains = np.bincount(
            entry_ids, after - before, len(entries)
        ) + clean_hits * weight * np.log(MISS_RATE)
        return np.where(excluded, 0.0, gains.round(6))

    selected = {}
    while entries:
        totals = np.bincount(text_ids, counts * weights[entry_ids])[text_ids]
        gains_by_class = {
            word_class: compute_gains(totals, weight)
            for word_class, weight in class_weights.items()
        }
        best_class = max(
            gains_by_class, key=lambda word_class: gains_by_class[word_class].max()
        )
        best_index = gains_by_class[best_class].argmax()
        if gains_by_class[best_class][best_index] < MIN_GAIN:
            break
        selected[entries[best_index]], weights[best_index] = (
            best_class,
            class_weights[best_class],
        )
        excluded |= [_entries_overlap(entry, entries[best_index]) for entry in entries]
    return selected


def _entries_overlap(first: str, second: str) -> bool:
    pairs = ((first, second), (second, first))
    return first == second or any(
        stem.endswith("*") and other.startswith(stem[:-1]) for stem, other in pairs
    )
