"""Latent Dirichlet allocation by variational Bayes (Blei, Ng and Jordan 2003; Hoffman, Blei and Bach 2010).

Each task infers topic mixtures for its documents and returns expected counts by term and topic, which are summed to
form the next model. Training can resume from a saved model, so the same code serves batch and streaming jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.models.corpus import Block, Corpus, TermTable
from topicmill.models.exact_sums import Arrays
from topicmill.models.points import SparsePoints
from topicmill.models.seeding import Sketch
from topicmill.models.training import warn_not_converged

MAX_PASSES = 100

# Training has converged when a pass changes the per-token log-likelihood by less than this.
TOLERANCE = 0.005

# The online optimizer takes MINI_BATCHES steps per pass. Step t (0-based) has size (t + STEP_DELAY) ** -STEP_DECAY.
MINI_BATCHES, STEP_DELAY, STEP_DECAY = 4, 4, 0.6

# A document's mixture has converged when a step changes no topic share by more than this. Checked after every round.
SHARE_TOLERANCE = 1e-5

# Heavily overlapping topics can take a few hundred rounds to separate. Only unconverged documents keep iterating.
MAX_MIXTURE_ROUNDS = 500

_STEPS_PER_ROUND = 20
_BATCH_ENTRIES = 16_384
_EPSILON = np.float32(1e-30)


@dataclass(frozen=True)
class TopicModel:
    """An LDA model stored as expected counts by term and topic. ``totals`` includes the prior for every term."""

    counts: TermTable
    totals: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> TopicModel:
        """Build a model from stored rows of terms and their per-topic counts."""
        table = TermTable.of(counts)
        prior = 1 / table.width
        return cls(table, table.totals(lambda rows: (rows + prior).sum(axis=0)))

    @property
    def prior(self) -> float:
        """The Dirichlet concentration for both the document-topic and topic-term distributions."""
        return 1 / len(self.totals)

    def term_probabilities(self) -> DataFrame:
        """Return each ``term`` with its per-topic ``probabilities``."""
        probabilities = F.zip_with(
            "weights",
            F.lit(self.totals.tolist()),
            lambda count, total: (count + self.prior) / total,
        )
        return self.counts.frame.select("term", probabilities.alias("probabilities"))

    def top_terms(self, n: int) -> DataFrame:
        """Return the ``rank``, ``term`` and ``probability`` of the ``n`` most probable terms in each ``topic``."""
        probability = (F.col("weight") + self.prior) / F.get(
            F.lit(self.totals.tolist()), F.col("position")
        )
        top_df = self.counts.heaviest(n).withColumn("probability", probability)
        return top_df.selectExpr("position AS topic", "rank", "term", "probability")

    def inference(
        self, dtype: type = np.float64, smoothing: float = 0
    ) -> Callable[[Block], Inference]:
        prior = self.prior
        scale = _exp_digamma(self.totals + _EPSILON)

        def build_inference(block: Block) -> Inference:
            factors = _exp_digamma(block.model + prior + smoothing) / scale
            return Inference(np.maximum(factors, _EPSILON).astype(dtype), prior)

        return build_inference

    def mixtures(self, corpus: Corpus) -> DataFrame:
        """Return each document's topic ``shares``, dominant topic (``strongest``) and convergence flag (``settled``)."""
        inference = self.inference()

        def score_block(block: Block) -> dict[str, np.ndarray]:
            shares, converged = inference(block).mixtures(block.points)
            return {
                "shares": shares,
                "strongest": shares.argmax(axis=1).astype(np.int32),
                "settled": converged,
            }

        return corpus.scores(
            self.counts,
            score_block,
            "shares array<double>, strongest int, settled boolean",
        )

    def perplexity(self, corpus: Corpus) -> float:
        """Compute document-completion perplexity, holding out the tokens of every second term in each document."""
        inference = self.inference()
        prior = self.prior
        totals = self.totals

        def score_held_out(block: Block) -> dict[str, np.ndarray]:
            points = block.points
            held_out = points.values * (
                (np.arange(len(points.values)) - points.offsets[points.rows]) % 2
            )
            shares, _ = inference(block).mixtures(
                points.with_values(points.values - held_out)
            )
            topics = ((block.model + prior) / totals).T
            likelihood = sum(
                share[points.rows] * topic[points.columns]
                for share, topic in zip(shares.T, topics)
            )
            log_likelihood = points.row_totals(held_out * np.log(likelihood))
            return {
                "log_likelihood": log_likelihood,
                "tokens": points.row_totals(held_out),
            }

        scores = corpus.scores(
            self.counts, score_held_out, "log_likelihood double, tokens double"
        )
        return scores.selectExpr("exp(-sum(log_likelihood) / sum(tokens))").first()[0]


@dataclass(frozen=True)
class Inference:
    """Task-local inference state: exp(E[log probability]) of every term (rows) in every topic (columns)."""

    term_factors: np.ndarray
    prior: float

    def mixtures(self, documents: SparsePoints) -> Arrays:
        """Return each document's topic shares and whether they converged."""
        return self._infer(documents, MAX_MIXTURE_ROUNDS)[:2]

    def expected_counts(self, documents: SparsePoints) -> Arrays:
        """Return the expected term-topic counts and an array of the total log-likelihood and token count.

        Inference runs for a single round because the model itself has not converged yet.
        """
        _, _, topic_factors, likelihoods = self._infer(documents, 1)
        weighted_counts = documents.with_values(
            documents.values / likelihoods
        ).weighted_sums(topic_factors)
        likelihood_stats = np.array(
            [documents.values @ np.log(likelihoods), documents.values.sum()]
        )
        return [weighted_counts.T * self.term_factors, likelihood_stats]

    def _infer(self, documents: SparsePoints, max_rounds: int) -> Arrays:
        """Return per-document topic shares, convergence flags and topic factors, followed by per-entry likelihoods.

        Documents of similar length are padded into one array, so each step is two batched matrix multiplications.
        """
        lengths = np.diff(documents.offsets)
        num_topics = self.term_factors.shape[1]
        shares, factors = np.empty((2, len(documents), num_topics))
        likelihoods = np.empty(len(documents.values))
        converged = np.zeros(len(documents), bool)
        for doc_idx in _bucket_by_length(lengths):
            mask = np.arange(lengths[doc_idx].max()) < lengths[doc_idx, None]
            entry_idx = np.where(
                mask, documents.offsets[doc_idx, None] + np.arange(mask.shape[1]), 0
            )
            counts = (documents.values[entry_idx] * mask).astype(
                self.term_factors.dtype
            )
            term_factors = self.term_factors[documents.columns[entry_idx]]
            scale = term_factors @ np.ones(num_topics, term_factors.dtype)
            term_factors /= scale[:, :, None]
            mixture = np.ones((len(doc_idx), num_topics), term_factors.dtype)
            for _ in range(max_rounds):
                mixture, factor, likelihood, active = self._round(
                    mixture, term_factors, counts
                )
                shares[doc_idx], factors[doc_idx], converged[doc_idx] = (
                    mixture,
                    factor,
                    ~active,
                )
                likelihoods[entry_idx[mask]] = (
                    likelihood[mask].astype(np.float64) * scale[mask]
                )
                if not active.any():
                    break
                state = doc_idx, mixture, term_factors, counts, entry_idx, mask, scale
                doc_idx, mixture, term_factors, counts, entry_idx, mask, scale = (
                    array[active] for array in state
                )
        return [
            shares / shares.sum(axis=1, keepdims=True),
            converged,
            factors,
            likelihoods,
        ]

    def _round(
        self, mixture: np.ndarray, term_factors: np.ndarray, counts: np.ndarray
    ) -> Arrays:
        """Run one round of variational updates.

        Returns the new mixtures, the factors and likelihoods used to compute them, and a mask of unconverged documents.
        """
        for _ in range(_STEPS_PER_ROUND):
            prev_mixture = mixture
            factor = _exp_expected_log(mixture)
            likelihood = (term_factors @ factor[:, :, None])[:, :, 0] + _EPSILON
            mixture = (
                self.prior
                + factor * ((counts / likelihood)[:, None] @ term_factors)[:, 0]
            )
        active = np.abs(mixture - prev_mixture).max(
            axis=1
        ) > SHARE_TOLERANCE * mixture.sum(axis=1)
        return [mixture, factor, likelihood, active]


def fit(
    corpus: Corpus,
    sketch: Sketch,
    num_topics: int,
    vocab_size: int | None = None,
    online_passes: int = 0,
) -> TopicModel:
    """Fit an LDA model on the full corpus. ``vocab_size`` defaults to the number of distinct terms in the corpus.

    Each topic is initialised from a cluster, which saves most of the passes that random initialisation needs. Batch
    passes then run until convergence. If ``online_passes`` is set, exactly that many passes run instead, each made up
    of several stochastic steps.
    """
    seed_labels = sketch.summary.partition(num_topics)
    num_tokens = corpus.tokens
    vocab_size = vocab_size or corpus.vocabulary_size

    def count_by_cluster(block: Block) -> Arrays:
        counts = block.points.sums(seed_labels[sketch.groups(block)], num_topics)
        return [counts.T, counts.sum(axis=1)]

    counts, (totals,) = corpus.sum_by_term(
        None,
        count_by_cluster,
        num_topics,
        num_tokens,
        [(num_topics,)],
        reads=sketch.columns,
    )
    # The first pass uses add-one smoothing so that terms can move out of their initial cluster.
    if online_passes:
        return _fit_online(
            corpus,
            TopicModel(counts, totals + vocab_size / num_topics),
            num_tokens,
            vocab_size,
            online_passes,
        )
    return _fit_until_converged(
        corpus,
        TopicModel(counts, totals + vocab_size),
        num_tokens,
        vocab_size / num_topics,
        smoothing=1,
    )


def update(corpus: Corpus, prev_model: TopicModel, decay: float) -> DataFrame:
    """Train on new documents and return the updated counts, with the previous counts weighted by ``decay``."""
    decayed_counts = prev_model.counts.frame.withColumn(
        "weights", F.transform("weights", lambda count: count * decay)
    )
    num_new_terms = (
        corpus.routes.select("term")
        .distinct()
        .join(decayed_counts, "term", "left_anti")
        .count()
    )
    prior_mass = prev_model.prior * prev_model.counts.frame.count()
    base_totals = (
        decay * (prev_model.totals - prior_mass)
        + prior_mass
        + prev_model.prior * num_new_terms
    )
    updated_counts = _fit_until_converged(
        corpus, prev_model, corpus.tokens, base_totals, decayed_counts
    ).counts.frame
    return updated_counts.unionByName(
        decayed_counts.join(updated_counts, "term", "left_anti")
    )


def _fit_until_converged(
    corpus: Corpus,
    model: TopicModel,
    num_tokens: int,
    base_totals: np.ndarray | float,
    base_counts: DataFrame | None = None,
    smoothing: float = 0,
) -> TopicModel:
    num_topics = len(model.totals)
    prev_log_likelihood = -np.inf
    shapes = [(num_topics,), (2,)]
    for _ in range(MAX_PASSES):
        e_step = partial(_e_step, model.inference(np.float32, smoothing))
        counts, (totals, likelihood_stats) = corpus.sum_by_term(
            model.counts, e_step, num_topics, num_tokens, shapes, base_counts
        )
        model.counts.release()
        model = TopicModel(counts, base_totals + totals)
        avg_log_likelihood = likelihood_stats[0] / likelihood_stats[1]
        smoothing = 0
        if abs(avg_log_likelihood - prev_log_likelihood) < TOLERANCE:
            return model
        prev_log_likelihood = avg_log_likelihood
    warn_not_converged("the topic model", MAX_PASSES)
    return model


def _fit_online(
    corpus: Corpus, model: TopicModel, num_tokens: int, vocab_size: int, passes: int
) -> TopicModel:
    """Run online variational Bayes. Each step moves the model toward a mini-batch estimate scaled to the corpus size."""
    num_topics = len(model.totals)
    with corpus.mini_batches(MINI_BATCHES) as batches:
        for step, batch in enumerate(batches * passes):
            smoothing = int(step < MINI_BATCHES)
            inference = TopicModel(
                model.counts, model.totals + smoothing * vocab_size
            ).inference(np.float32, smoothing)
            counts, (totals, (_, batch_tokens)) = batch.sum_by_term(
                model.counts,
                partial(_e_step, inference),
                num_topics,
                num_tokens,
                [(num_topics,), (2,)],
                only_known=True,
            )
            if batch_tokens:
                step_size = (step + STEP_DELAY) ** -STEP_DECAY
                blend = partial(
                    _weighted_sum, 1 - step_size, step_size * num_tokens / batch_tokens
                )
                updated_counts = model.counts.updated(counts, blend)
                model.counts.release()
                model = TopicModel(
                    updated_counts,
                    blend(model.totals, totals) + step_size * vocab_size / num_topics,
                )
            counts.release()
    return model


def _e_step(inference: Callable[[Block], Inference], block: Block) -> Arrays:
    counts, likelihood_stats = inference(block).expected_counts(block.points)
    return [counts, counts.sum(axis=0), likelihood_stats]


def _weighted_sum(
    old_weight: float, new_weight: float, old: np.ndarray, new: np.ndarray
) -> np.ndarray:
    return old_weight * old + new_weight * new


def _bucket_by_length(lengths: np.ndarray) -> list[np.ndarray]:
    """Group document indices into batches that fit the CPU cache, with document lengths within about 25%."""
    bucket_ids = np.ceil(np.log(lengths + 8) / np.log(1.25))
    buckets = [
        np.flatnonzero(bucket_ids == bucket_id) for bucket_id in np.unique(bucket_ids)
    ]
    batch_counts = [
        min(len(bucket), lengths[bucket].sum() // _BATCH_ENTRIES + 1)
        for bucket in buckets
    ]
    return [
        batch
        for bucket, num_batches in zip(buckets, batch_counts)
        for batch in np.array_split(bucket, num_batches)
    ]


def _exp_expected_log(concentrations: np.ndarray) -> np.ndarray:
    """Compute exp(E[log p]) for one Dirichlet distribution per row."""
    return _exp_digamma(concentrations) / _exp_digamma(
        concentrations.sum(axis=1, keepdims=True) + _EPSILON
    )


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) with a relative error below 1e-5.

    Uses the asymptotic series at x + 3 and three steps of the recurrence relation.
    """
    y = x + 2.5
    series = y + (1 / 24 - 37 / 5760 / (y * y + 0.55)) / y
    return series * np.exp(-(1 / x + 1 / (x + 1) + 1 / (x + 2)))
