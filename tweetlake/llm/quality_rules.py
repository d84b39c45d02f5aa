"""Quality rules whose cutoffs come with a guarantee.

Each text is measured once: words, symbols, repeated lines and repeated
three-word passages. Fixed base rules reject texts that are too short or
mostly repetition. Further cutoffs are learned from labelled documents: for
every stratum (the language), one rule that rejects a text if any signal
reaches its cutoff. The rule is *safe* when an exact binomial test shows, at a
stated confidence, that it rejects at most a small share of the good documents
of that stratum.

The stratum's bad documents and a fifth of the good ones of all strata propose
the cutoffs, one after the other; the stratum's other good documents test the
rule as it grows, up to the first failure. A stratum that needs all its good
documents for the test leaves the proposals to those of the others. So trying many cutoffs costs no confidence (fixed-sequence testing),
and all signals together are tested once against the whole share; the
confidence is divided by the number of strata only (Bonferroni). A stratum
with too few labels to prove anything has no learned cutoff, so nothing is
rejected there beyond the base rules.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetlake.llm.common import spare_name
from tweetlake.session import RoundStore

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, n_marks long, n_capitals long")

#: Signals that grow with poor quality, each as a share of the words.
SIGNALS = {
    "symbols": "n_symbols",
    "exclamations": "n_marks",
    "capitals": "n_capitals",
    "repeats": "n_repeat_words",
    "same_lines": "n_dup_lines",
}

#: Signals are compared in steps of 1/50 of a word, up to one per word.
STEPS = 50


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``; zeros for null."""
    if not text:
        return (0,) * 7
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # bytes split at the six ASCII white-space characters only
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), text.count("!"),
            sum(map(bytes.isupper, words)))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window occurring twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(end, i)
            end = i + 3
    return covered


def measures(text: Column) -> Column:
    """The measures of a text column."""
    @F.pandas_udf(MEASURES)
    def measure(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in MEASURES.split(",")]
        for batch in texts:
            yield pd.DataFrame([measure_text(t) for t in batch], columns=names, dtype="int64")

    # Spark would otherwise repeat the function below a filter on its result, with a second Python worker.
    return measure.asNondeterministic()(text)


def base_failed(m: Column) -> Column:
    """True where the fixed rules reject a text with these measures."""
    return ((m["n_words"] < MIN_WORDS)
            | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"]))


def _levels(m: Column) -> Column:
    """Each signal as a whole number of steps, 0 to ``STEPS``."""
    return F.struct(*[
        F.least(F.lit(STEPS), F.floor(STEPS * m[name] / F.greatest(m["n_words"], F.lit(1))))
        .cast("int").alias(signal) for signal, name in SIGNALS.items()])


def log_binomial_cdf(hits: int, trials: int, p: float) -> float:
    """Log of the chance of at most ``hits`` successes in ``trials``."""
    terms = [math.lgamma(trials + 1) - math.lgamma(i + 1) - math.lgamma(trials - i + 1)
             + i * math.log(p) + (trials - i) * math.log1p(-p) for i in range(hits + 1)]
    top = max(terms)
    return min(0.0, top + math.log(sum(math.exp(t - top) for t in terms)))


def safe_cutoffs(levels: np.ndarray, trial: np.ndarray, good: np.ndarray, bad: np.ndarray,
                 max_share: float, log_alpha: float) -> dict[int, int]:
    """The step from which texts are rejected, by signal number.

    Each row of ``levels`` has the steps of all signals; ``trial``, ``good``
    and ``bad`` count the labelled documents with those steps: good ones that
    propose cutoffs, good ones that test them, and bad ones. The rule is safe
    if, were its true share of rejected good documents above ``max_share``,
    so few rejections would be seen with a chance of at most alpha.
    """
    n, n_trial, n_bad = int(good.sum()), max(int(trial.sum()), 1), max(int(bad.sum()), 1)
    cutoffs: dict[int, int] = {}
    rejected = np.zeros(len(levels), dtype=bool)
    while True:
        best = None
        for signal in range(levels.shape[1]):
            column, left = levels[:, signal], ~rejected
            lost, caught = (np.bincount(column[left], weights=w[left], minlength=STEPS + 1)[::-1].cumsum()[::-1]
                            for w in (trial, bad))
            for step in range(STEPS, 0, -1):
                gain = caught[step] / n_bad - lost[step] / n_trial
                if gain > 1e-12 and trial[rejected].sum() + lost[step] <= max_share * n_trial:
                    offer = (-lost[step], gain, step, -signal)
                    best = offer if best is None else max(best, offer)
        if best is None:
            return cutoffs
        step, signal = best[2], -best[3]
        rejected = rejected | (levels[:, signal] >= step)
        hits = int(good[rejected].sum())
        if n == 0 or hits > max_share * n or log_binomial_cdf(hits, n, max_share) > log_alpha:
            return cutoffs
        cutoffs[signal] = step


def learn_cutoffs(measured: DataFrame, labels: DataFrame, max_false_reject: float = 0.01,
                  confidence: float = 0.95) -> DataFrame:
    """``(stratum, cutoffs)``: a map from signal to the step that rejects.

    ``measured`` has ``doc_id``, ``stratum`` and ``m`` (the measures);
    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null labels
    and labels of unknown documents are ignored; a document labelled both
    ways counts as bad). The share of good documents rejected by all signals
    together stays below ``max_false_reject`` in every stratum, with
    probability ``confidence`` over all strata. Only counts of labelled
    documents with equal steps are shuffled.
    """
    verdict = (labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
               .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    rows = (measured.filter(~base_failed(F.col("m")))
            .select("doc_id", "stratum", _levels(F.col("m")).alias("levels"))
            .join(verdict, "doc_id"))
    is_good, proposes = F.col("quality") > 0, F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    counts = rows.groupBy("stratum", *[F.col("levels")[signal].alias(signal) for signal in SIGNALS]).agg(
        F.count_if(is_good & proposes).alias("n_trial"), F.count_if(is_good & ~proposes).alias("n_good"),
        F.count_if(~is_good).alias("n_bad"))
    # 1.05 covers the error of the approximate number of strata.
    strata = measured.agg(F.approx_count_distinct("stratum", 0.01)).first()[0]
    log_alpha = math.log((1 - confidence) / max(1.0, 1.05 * strata))

    needed = log_alpha / math.log1p(-max_false_reject)  # good documents that prove a rule which rejects none

    @F.pandas_udf("map<string,int>")
    def choose(own_rows: pd.Series, all_trials: pd.Series) -> pd.Series:
        names, out = list(SIGNALS), []
        for own, trials in zip(own_rows, all_trials):
            own, trials = (pd.DataFrame(list(rows), columns=[*names, *columns])
                           for rows, columns in ((own, ("n_trial", "n_good", "n_bad")), (trials, ("n_trial",))))
            good, trial = own["n_good"], own["n_trial"] * 0
            if good.sum() < needed:  # proposals come from the other strata alone
                good, trial = good + own["n_trial"], -own["n_trial"]
            none = np.zeros(len(trials), dtype=int)
            found = safe_cutoffs(pd.concat([own[names], trials[names]]).to_numpy(), np.concatenate([trial, trials["n_trial"]]),
                                 np.concatenate([good, none]), np.concatenate([own["n_bad"], none]), max_false_reject, log_alpha)
            out.append({names[i]: step for i, step in found.items()})
        return pd.Series(out, dtype=object)

    levels = [F.col(signal) for signal in SIGNALS]
    own = counts.groupBy("stratum").agg(F.collect_list(F.struct(*levels, "n_trial", "n_good", "n_bad")).alias("own"))
    trials = counts.groupBy(*levels).agg(F.sum("n_trial").alias("n_trial")).agg(  # one row
        F.collect_list(F.struct(*levels, "n_trial")).alias("trials"))
    return own.crossJoin(F.broadcast(trials)).select("stratum", choose("own", "trials").alias("cutoffs"))


def _stratum(docs: DataFrame, column: str) -> Column:
    return F.coalesce(docs[column].cast("string"), F.lit("")) if column else F.lit("")


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``kept``: passed the base rules and every cutoff."""
    levels = _levels(F.col("m"))
    rejected = F.lit(False)
    for signal in SIGNALS:
        rejected = rejected | F.coalesce(levels[signal] >= F.col("cutoffs")[signal], F.lit(False))
    return (measured.join(cutoffs, "stratum", "left")
            .withColumn("kept", ~base_failed(F.col("m")) & ~rejected).drop("cutoffs"))


def measured_documents(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``(doc_id, stratum, m)``; a null stratum is the empty string."""
    return docs.select("doc_id", _stratum(docs, stratum).alias("stratum"), measures(docs["text"]).alias("m"))


def quality_verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **options) -> DataFrame:
    """``(doc_id, stratum, m, kept)``: one row per document.

    ``docs`` has ``doc_id``, ``text`` and the stratum column; other columns
    are ignored. A null or empty text has no words and fails the base rules.
    Repeated documents are judged alike. Without labels only the base rules
    apply. Measures are written once to the session's shared folder.
    """
    store = RoundStore(docs.sparkSession, "quality")
    measured, _ = store.write(measured_documents(docs, stratum), "measures")
    cutoffs, _ = store.write(learn_cutoffs(measured, labels, **options), "cutoffs")
    return judge(measured, cutoffs)


def keep_good_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **options) -> DataFrame:
    """The documents that pass, with all their columns.

    The cutoffs are learned first; the texts are then measured again where
    they lie, so no text is shuffled to learn its verdict.
    """
    store = RoundStore(docs.sparkSession, "quality")
    measured, _ = store.write(measured_documents(docs, stratum), "measures")
    cutoffs, _ = store.write(learn_cutoffs(measured, labels, **options), "cutoffs")
    row = spare_name(docs, "row")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias(row),
                       _stratum(docs, stratum).alias("stratum"), measures(docs["text"]).alias("m"))
    return judge(rows, cutoffs).filter("kept").select(f"{row}.*")
