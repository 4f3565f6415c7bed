"""Estimate document quality from labeling functions (rules), without ground-truth labels.

The label model follows Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates
Using the EM Algorithm" (1979): votes are conditionally independent given a document's latent
quality, and each rule has its own vote probabilities. Spark counts the documents per vote pattern,
and expectation-maximisation runs on those counts, which is equivalent to using all documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.files import materialize
from smeltery.llm.signals import compute_text_signals

BAD, ABSTAIN, GOOD = -1, 0, 1

#: Limits the number of vote patterns collected to the driver to `3 ** MAX_RULES`.
MAX_RULES = 12

# Prior pseudo-counts of bad, abstain and good votes (columns) for bad and good documents (rows).
# Assuming that each rule is better than random breaks the symmetry between the two classes.
_PRIOR_VOTES = np.array([[2.0, 2.0, 0.5], [0.5, 2.0, 2.0]])


@dataclass(frozen=True)
class LabelingFunction:
    """Votes bad or good based on SQL conditions, or else abstains. `bad_if` takes precedence."""

    name: str
    bad_if: str = "false"
    good_if: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


#: Rules over the output of `compute_text_signals`. Most only vote bad or abstain: good votes for
#: the mere absence of a defect are correlated, and the model would mistake that for accuracy.
PROSE_RULES = (
    LabelingFunction(
        "plain_words", "n_plain_words < 0.7 * n_words", "n_plain_words > 0.9 * n_words"
    ),
    LabelingFunction("symbols", bad_if="n_symbols > 0.1 * n_words"),
    LabelingFunction(
        "capitals",
        "n_capitals > 0.3 * word_chars",
        "n_capitals > 0.005 * word_chars AND n_capitals < 0.06 * word_chars",
    ),
    LabelingFunction(
        "punctuation",
        bad_if="n_punctuation < 0.03 * n_words OR n_punctuation > 0.6 * n_words",
    ),
    LabelingFunction(
        "word_length", bad_if="word_chars < 3 * n_words OR word_chars > 10 * n_words"
    ),
    LabelingFunction("vocabulary", bad_if="n_distinct_words < 0.2 * n_words"),
    LabelingFunction("repeated_phrases", bad_if="n_repeat_words > 0.3 * n_words"),
    LabelingFunction("repeated_lines", bad_if="n_dup_lines > 0.3 * n_lines"),
)

#: Hard filter that rejects texts that are too short or too repetitive, regardless of votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True)
class LabelModel:
    """Bad/good class priors (`shares`) and vote probabilities `chances[rule, class, vote + 1]`."""

    shares: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, tolerance: float = 1e-10
    ) -> LabelModel:
        """Run expectation-maximisation until the per-document log-likelihood converges."""
        one_hot = np.eye(3, dtype=bool)[patterns + 1]
        model = cls._estimate(one_hot, np.zeros((len(counts), 2)))
        prev_log_likelihood = -np.inf
        while True:
            log_joint = np.log(model.shares) + np.einsum(
                "prv,rqv->pq", one_hot, np.log(model.chances)
            )
            log_evidence = np.logaddexp(log_joint[:, 0], log_joint[:, 1])
            log_prior = (
                np.log(model.shares).sum()
                + (_PRIOR_VOTES * np.log(model.chances)).sum()
            )
            log_likelihood = (counts @ log_evidence + log_prior) / (counts.sum() + 1)
            if log_likelihood - prev_log_likelihood < tolerance:
                return model
            expected_counts = (
                np.exp(log_joint - log_evidence[:, None]) * counts[:, None]
            )
            model = cls._estimate(one_hot, expected_counts)
            prev_log_likelihood = log_likelihood

    @classmethod
    def _estimate(cls, one_hot: np.ndarray, expected_counts: np.ndarray) -> LabelModel:
        class_counts = expected_counts.sum(axis=0) + 1
        votes = np.einsum("pq,prv->rqv", expected_counts, one_hot) + _PRIOR_VOTES
        return cls(
            class_counts / class_counts.sum(), votes / votes.sum(axis=2, keepdims=True)
        )

    def accuracies(self) -> np.ndarray:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint = self.chances * self.shares[:, None]
        p_correct = joint[:, 0, BAD + 1] + joint[:, 1, GOOD + 1]
        return p_correct / (1 - joint[:, :, ABSTAIN + 1].sum(axis=1))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = F.lit(float(np.log(self.shares[1] / self.shares[0])))
        for i, (p_given_bad, p_given_good) in enumerate(self.chances):
            log_odds += F.get(
                F.lit(np.log(p_given_good / p_given_bad).tolist()), votes[i] + 1
            )
        return 1 / (1 + F.exp(-log_odds))


def with_votes(df: DataFrame, rules: Sequence[LabelingFunction]) -> DataFrame:
    """Add or replace `votes`, with one entry per rule. A null condition is treated as false."""
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"there must be from 1 to {MAX_RULES} rules")
    return df.withColumn("votes", F.array(*(rule.vote() for rule in rules)))


def fit_label_model(df: DataFrame, rules: Sequence[LabelingFunction]) -> LabelModel:
    """Fit the label model to the rules' votes on all rows. Empty input yields the prior."""
    pattern_counts = with_votes(df, rules).groupBy("votes").count().toArrow()
    patterns = (
        pattern_counts["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(rules))
    )
    order = np.lexsort(patterns.T)
    return LabelModel.fit(patterns[order], pattern_counts["count"].to_numpy()[order])


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[LabelingFunction] = PROSE_RULES,
    *,
    base_failure: str = BASE_FAILURE_CONDITION,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's text signals, `votes`, `quality_probability`, `base_failed` and `kept`.

    A document is kept if it does not match `base_failure` and scores at least `min_probability`,
    so a single bad vote does not necessarily reject it. Null text is treated as empty: the default
    rules abstain, and it fails the hard filter. Null IDs and duplicate rows are scored like any
    other row, and extra columns are ignored.
    """
    signals = materialize(compute_text_signals(docs))
    probability = fit_label_model(signals, rules).probability(F.col("votes"))
    scored = with_votes(signals, rules).withColumns(
        {"quality_probability": probability, "base_failed": F.expr(base_failure)}
    )
    meets_threshold = F.col("quality_probability") >= min_probability
    return scored.withColumn("kept", ~F.col("base_failed") & meets_threshold)
