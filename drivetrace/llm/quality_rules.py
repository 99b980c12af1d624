"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

Each rule maps a document to a level (higher is worse) and rejects it above a cutoff. Suppose each rule's cutoff is the
b-th highest level among n good labelled documents, and the b values sum to K across rules. Then the probability that
the combined false rejection rate exceeds alpha is at most P(Binomial(n, alpha) < K), for any joint distribution of the
levels (Tukey, "Statistically equivalent blocks", 1947). Each stratum uses the largest K that keeps this probability
within its Bonferroni-corrected significance level.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivetrace.llm.batches import (
    TokenizedTexts,
    byte_lengths,
    iter_chunk_slices,
    concat_bytes,
    segment_ids,
    segment_sums,
    split_words,
)
from drivetrace.llm.columns import null_safe_key
from drivetrace.operators.joins import salted_join
from drivetrace.sources.workspace import materialize

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Base check: documents matching this predicate are rejected regardless of calibration.
BASE_FAILED_SQL = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Each rule's metric, between 0 and 1. When labels are scarce, earlier rules are assigned cutoffs first.
RULES = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "duplicate_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "long_words": "1 - n_words / word_chars",
    "short_words": "n_words / word_chars",
}
MAX_LEVEL = 1000


@dataclass(frozen=True)
class RiskBound:
    """With probability `confidence`, the rules reject at most `false_rejection` of the good documents in every
    stratum. The bound covers documents that pass the base check and assumes the labelled ones are a random sample.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "false_rejection and confidence must lie strictly between 0 and 1"
            )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of `STATISTIC_COLUMNS` computed over the full text. All fields are 0 for a null text.

    n_lines counts non-blank lines, and n_dup_lines counts those that duplicate an earlier line. n_repeat_words
    counts the words covered by 8-grams that occur more than once in the text.
    """

    @F.arrow_udf(", ".join(f"{name} bigint" for name in STATISTIC_COLUMNS))
    def compute_text_statistics(texts: pa.Array) -> pa.Array:
        columns = np.hstack(
            [
                _compute_statistics(texts[rows].fill_null(""))
                for rows in iter_chunk_slices(texts)
            ]
        )
        return pa.StructArray.from_arrays(list(columns), STATISTIC_COLUMNS)

    return compute_text_statistics(text)


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    vocab_bytes = concat_bytes(words.vocabulary)
    lengths = byte_lengths(words.vocabulary)
    n_symbols, n_capitals = (
        words.totals(
            segment_sums(np.isin(np.arange(256), list(charset))[vocab_bytes], lengths)
        )
        for charset in (SYMBOLS, CAPITALS)
    )
    word_chars = words.totals(pc.utf8_length(words.vocabulary).to_numpy())
    doc_lines = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    n_lines = [len(lines) for lines in doc_lines]
    n_dup_lines = [len(lines) - len(set(lines)) for lines in doc_lines]
    return np.array(
        [
            words.counts,
            word_chars,
            n_symbols,
            n_dup_lines,
            _count_repeated_words(words),
            n_lines,
            n_capitals,
        ],
        np.int64,
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count each text's words in repeated 8-grams by prefix doubling. An n-gram can repeat only if both halves do."""
    doc_indices = segment_ids(words.counts)
    starts = np.arange(len(doc_indices))
    keys = doc_indices * len(words.vocabulary) + words.ids
    for width in (1, 2, 4, 8):
        codes = pd.factorize(keys)[0]
        is_repeated = np.bincount(codes)[codes] > 1
        starts = starts[is_repeated]
        codes = codes[is_repeated]
        if width < 8:
            ngram_ids = np.full(len(doc_indices) + width, -1)
            ngram_ids[starts] = codes
            starts = starts[ngram_ids[starts + width] >= 0]
            keys = ngram_ids[starts] * len(doc_indices) + ngram_ids[starts + width]
    is_covered = np.zeros(len(doc_indices), bool)
    for offset in range(8):
        is_covered[starts + offset] = True
    return segment_sums(is_covered, words.counts)


def max_tolerance_blocks(
    n_good: int, false_rejection: float, significance: float
) -> int:
    """Return the largest K whose exact probability P(Binomial(n_good, false_rejection) < K) is <= `significance`."""
    k = np.arange(min(n_good, int(n_good * false_rejection) + 1))
    log_ratios = np.log(
        (n_good - k) / (k + 1) * false_rejection / (1 - false_rejection)
    )
    log_pmf = n_good * np.log1p(-false_rejection) + np.concatenate(
        ([0], np.cumsum(log_ratios))
    )
    return int((np.logaddexp.accumulate(log_pmf) <= np.log(significance)).sum())


def choose_cutoffs(
    good_hist: np.ndarray,
    bad_hist: np.ndarray,
    false_rejection: float,
    significance: float,
) -> list[int]:
    """Choose a cutoff per rule from histograms of labelled documents by rule and level. `MAX_LEVEL` rejects nothing.

    If a cutoff satisfies the risk bound, so does any higher one. The median of the valid cutoffs with the best accuracy
    on labelled documents is chosen, so the false rejection budget is only used where it removes bad documents.
    """
    n_blocks = max_tolerance_blocks(
        int(good_hist[0].sum()), false_rejection, significance
    )
    cutoffs = []
    for rule_index, histograms in enumerate(zip(good_hist, bad_hist)):
        good_above, bad_above = (hist.sum() - np.cumsum(hist) for hist in histograms)
        within_bound = good_above < len(range(rule_index, n_blocks, len(good_hist)))
        gains = np.where(within_bound, bad_above - good_above, 0)
        best_cutoffs = np.flatnonzero(gains == gains.max())
        cutoffs.append(
            int(best_cutoffs[len(best_cutoffs) // 2]) if gains.max() > 0 else MAX_LEVEL
        )
    return cutoffs


def calibrate(stats: DataFrame, labels: DataFrame, risk: RiskBound) -> DataFrame:
    """Return one row of `cutoffs`, in `RULES` order, for each `stratum` that has labelled `levels`.

    Labels are not sampled. They are pre-aggregated into histograms, so per-task memory is independent of stratum size.
    """
    mean_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    holdout = (
        stats.select("doc_id", "stratum", "levels")
        .join(mean_labels.where("label IN (0, 1)"), "doc_id")
        .distinct()
    )
    by_rule = holdout.select(
        "stratum",
        F.col("label").cast("int"),
        F.posexplode("levels").alias("rule", "level"),
    )
    histograms = materialize(by_rule.groupBy(*by_rule.columns).count())
    significance = (1 - risk.confidence) / max(
        histograms.select("stratum").distinct().count(), 1
    )

    def calibrate_stratum(pdf: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((2, len(RULES), MAX_LEVEL + 1), np.int64)
        counts[pdf["label"], pdf["rule"], pdf["level"]] = pdf["count"]
        cutoffs = choose_cutoffs(
            counts[1], counts[0], risk.false_rejection, significance
        )
        return pd.DataFrame({"stratum": [pdf["stratum"].iloc[0]], "cutoffs": [cutoffs]})

    return histograms.groupBy("stratum").applyInPandas(
        calibrate_stratum, "stratum string, cutoffs array<int>"
    )


def apply_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskBound = RiskBound(),
) -> DataFrame:
    """Evaluate documents (doc_id, text and the stratum column) against rules calibrated on labels (doc_id, quality).

    Returns doc_id, `STATISTIC_COLUMNS`, base_failed, kept and failed_rules (rule names) for each input row.

    A level equal to its cutoff passes. Null and empty texts fail the base check. Null is treated as a separate stratum,
    and only the base check applies in strata with too few labels to satisfy the risk bound. Labels other than 0 and 1,
    null ids and conflicting labels are ignored. Duplicate rows are each evaluated but count once for calibration.
    Empty input gives empty output.
    """
    levels = F.array(
        *[F.expr(f"int(ceil({MAX_LEVEL} * ({metric})))") for metric in RULES.values()]
    )
    stats_struct = text_statistics(F.make_valid_utf8("text"))
    stats = materialize(
        docs.select(
            "doc_id",
            null_safe_key(stratum).alias("stratum"),
            stats_struct.alias("statistics"),
        )
        .select("doc_id", "stratum", "statistics.*")
        .withColumn("base_failed", F.expr(BASE_FAILED_SQL))
        .withColumn("levels", F.when(~F.col("base_failed"), levels))
    )
    with_cutoffs = salted_join(
        stats,
        calibrate(stats, labels, risk),
        ["stratum"],
        ["doc_id", "word_chars"],
        "left",
    )
    failures = [
        F.when(F.col("levels")[i] > F.col("cutoffs")[i], name)
        for i, name in enumerate(RULES)
    ]
    return with_cutoffs.withColumn(
        "failed_rules", F.array_compact(F.array(*failures))
    ).selectExpr(
        "doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        "NOT base_failed AND size(failed_rules) = 0 AS kept",
        "failed_rules",
    )
