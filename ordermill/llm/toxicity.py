"""Toxicity scoring with weak supervision.

1. The voters (labelling functions) are hand-written lexicons and patterns, plus lexicons mined from
   any available labels.
2. Every voter is applied to every document. From the vote pattern counts, a generative label model
   estimates voter accuracies and correlations, and assigns each document a posterior label.
3. A logistic regression over terms is trained on those posteriors. It also learns words that
   co-occur with the voters' words, and it is the only model used for scoring.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    make_valid_utf8,
    xxhash64,
)

from ordermill.llm.arrays import sigmoid
from ordermill.llm.label_model import LabelModel, fit_label_model
from ordermill.llm.rows import (
    bounded_sample,
    sample_labelled_texts,
    materialize_to_scratch,
    text_or_empty,
)
from ordermill.llm.sparse_fit import SparseSample, cover_positives, fit_logistic
from ordermill.llm.voters import STANDARD_VOTERS, Terms, Voter
from ordermill.llm.words import map_chunks, apply_text_udf

#: Limits the number of distinct vote patterns, which are collected to the driver.
MAX_VOTERS = 22

#: A term must occur in more than two toxic texts. Posterior labels count fractionally.
_MIN_SUPPORT = 2.5

#: Fraction of the labelled texts, and of the vocabulary, sampled for each mined lexicon.
_MINING_SHARE = 0.7


@dataclass(frozen=True)
class ToxicitySettings:
    """Voter configuration and size limits for training on the driver.

    ``mined_voters`` lexicons are mined from at most ``max_labelled`` labelled documents. The
    classifier is trained on at most ``max_training`` documents, labelled or not. Both steps use the
    ``max_terms`` terms most strongly associated with toxic texts.
    """

    voters: Sequence[Voter] = STANDARD_VOTERS
    mined_voters: int = 8
    max_labelled: int = 20_000
    max_training: int = 30_000
    max_terms: int = 3000
    l1: float = 0.02
    l2: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier whose ``weights`` cover ``terms`` first, then ``cues`` (voter features).

    ``label_model`` records how reliable each of ``voters`` was estimated to be during training.
    """

    terms: Sequence[str]
    cues: Sequence[Voter]
    intercept: float
    weights: np.ndarray
    voters: Sequence[Voter]
    label_model: LabelModel

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, features = _extract_features(texts, self.terms, self.cues)
        return sigmoid(
            self.intercept + np.bincount(rows, self.weights[features], len(texts))
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model from ``documents`` and ``labels``, which has ``doc_id`` and ``label`` (1 = toxic).

    Features come only from the text. Texts are deduplicated and their labels averaged. Null labels
    are ignored, and without any labels the hand-written voters provide all the supervision.
    """
    if not 0 < len(settings.voters) + settings.mined_voters <= MAX_VOTERS:
        raise ValueError(f"there must be from 1 to {MAX_VOTERS} voters")
    texts_df = documents.select("doc_id", _valid_text().alias("text"))
    labelled_df = materialize_to_scratch(
        sample_labelled_texts(texts_df, labels, settings.max_labelled)
    )
    voters = [*settings.voters, *_mine_voters(labelled_df, settings)]

    votes_df = _compute_votes(texts_df, labelled_df, voters)
    label_model = _fit_label_model_to_votes(votes_df, voters)

    @arrow_udf("double")
    def predict_posterior(packed_votes: pa.Array) -> pa.Array:
        return pa.array(
            label_model.posterior(_unpack_votes(packed_votes.to_numpy(), len(voters)))
        )

    sampled_votes_df = bounded_sample(votes_df, "text_hash", settings.max_training)
    soft_labels_df = materialize_to_scratch(
        sampled_votes_df.withColumn(
            "label", coalesce("label", predict_posterior("votes"))
        )
    )
    training_df = materialize_to_scratch(
        texts_df.select("text", xxhash64("text").alias("text_hash"))
        .join(broadcast(soft_labels_df), "text_hash")
        .dropDuplicates(["text_hash"])
    )
    terms = _select_toxic_terms(training_df, settings.max_terms)
    sample = _collect_sample(training_df, terms, settings.voters)
    intercept, weights = fit_logistic(sample, settings.l1, settings.l2)

    features = [*terms, *settings.voters]
    active_features = [
        feature for feature, weight in zip(features, weights, strict=True) if weight
    ]
    cues = [feature for feature in active_features if isinstance(feature, Voter)]
    terms = active_features[: len(active_features) - len(cues)]
    return ToxicityModel(
        terms, cues, intercept, weights[weights != 0], voters, label_model
    )


def with_toxicity_score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or overwrite the ``score`` column with the probability that each text is toxic.

    All rows and other columns are preserved. The score depends only on the full text, so identical
    texts get the same score. Null text is treated as empty, and empty input produces empty output.
    """
    return documents.withColumn(
        "score", apply_text_udf(model.score, "double", _valid_text())
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Keep the documents that score below ``threshold``, with their columns unchanged."""
    return documents.filter(
        apply_text_udf(model.score, "double", _valid_text()) < threshold
    )


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _mine_voters(labelled_df: DataFrame, settings: ToxicitySettings) -> list[Voter]:
    """Mine lexicons that each cover the toxic texts in a random subsample of the labelled data.

    A spuriously correlated term ends up in few lexicons and is outvoted. The vocabulary is also
    subsampled per lexicon, so terms that mostly co-occur with a more frequent term are found too.
    """
    terms = _select_toxic_terms(labelled_df, settings.max_terms)
    sample = _collect_sample(labelled_df, terms, [])
    _, prefix_ids = np.unique([term[:4] for term in terms], return_inverse=True)
    rng = np.random.default_rng(settings.seed)
    voters = []
    for voter_index in range(settings.mined_voters):
        row_mask, prefix_mask = (
            rng.random(n) < _MINING_SHARE for n in (len(sample.labels), len(terms))
        )
        term_indices = cover_positives(
            sample, row_mask, prefix_mask[prefix_ids], _MIN_SUPPORT
        )
        voters.append(
            Voter(f"mined_{voter_index}", tuple(terms[i] for i in term_indices))
        )
    return voters


def _compute_votes(
    texts_df: DataFrame, labelled_df: DataFrame, voters: Sequence[Voter]
) -> DataFrame:
    """Return ``text_hash``, a ``votes`` bitmask and a nullable ``label`` for each distinct text."""

    def compute_packed_votes(chunk: pa.Array) -> np.ndarray:
        return Terms(chunk).votes(voters) @ (1 << np.arange(len(voters)))

    text_hash = xxhash64("text").alias("text_hash")
    votes_df = texts_df.select(
        text_hash,
        apply_text_udf(compute_packed_votes, "long", col("text")).alias("votes"),
    ).distinct()
    labels_df = broadcast(labelled_df.select("text_hash", "label"))
    return materialize_to_scratch(votes_df.join(labels_df, "text_hash", "left"))


def _fit_label_model_to_votes(
    votes_df: DataFrame, voters: Sequence[Voter]
) -> LabelModel:
    pattern_counts = (
        votes_df.groupBy("votes", F.round("label").alias("label")).count().toArrow()
    )
    pattern_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    packed_votes, labels, counts = (
        column.to_numpy() for column in pattern_counts.columns
    )
    votes = _unpack_votes(packed_votes, len(voters))
    vote_margin = votes @ np.array([1 if voter.toxic else -1 for voter in voters])
    return fit_label_model(
        votes, counts, labels, first_guess=np.clip(vote_margin / 2, 0, 1)
    )


def _unpack_votes(packed_votes: np.ndarray, num_voters: int) -> np.ndarray:
    return packed_votes[:, None] >> np.arange(num_voters) & 1


def _select_toxic_terms(labelled_df: DataFrame, max_terms: int) -> list[str]:
    """Return terms that occur mostly in toxic texts, ranked by their total share of those texts.

    Each text's weight is divided among its terms, so long texts cannot dominate the ranking.
    """

    def aggregate_term_stats(chunk: pa.RecordBatch) -> pa.RecordBatch:
        terms = Terms(chunk["text"])
        vocabulary = terms.vocabulary()
        text_indices, term_indices = terms.find(vocabulary)
        labels = chunk["label"].to_numpy()[text_indices]
        contributions = {
            "toxic": labels,
            "clean": 1 - labels,
            "weight": labels / np.bincount(text_indices)[text_indices],
        }
        observed_indices = np.flatnonzero(np.bincount(term_indices))
        # Use fixed-point values (millionths) so the totals do not depend on summation order.
        scaled_sums = {
            name: np.bincount(term_indices, np.rint(x * 1e6))
            for name, x in contributions.items()
        }
        return pa.record_batch(
            {"term": vocabulary.take(observed_indices)}
            | {
                name: total[observed_indices].astype(np.int64)
                for name, total in scaled_sums.items()
            }
        )

    term_stats_df = (
        map_chunks(
            labelled_df,
            aggregate_term_stats,
            "term string, toxic long, clean long, weight long",
        )
        .groupBy("term")
        .agg(
            *((F.sum(name) / 1e6).alias(name) for name in ("toxic", "clean", "weight"))
        )
    )
    toxic_terms_df = term_stats_df.filter(
        f"toxic >= {_MIN_SUPPORT} AND toxic > 2 * clean"
    )
    return [
        row.term
        for row in toxic_terms_df.orderBy(desc("weight"), "term").take(max_terms)
    ]


def _extract_features(
    texts: pa.Array, terms: Sequence[str], cues: Sequence[Voter]
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel row and feature index arrays, sorted by row. Cues are indexed after terms."""
    text_terms = Terms(texts)
    (term_rows, term_indices), (cue_rows, cue_indices) = text_terms.find(
        terms
    ), np.nonzero(text_terms.votes(cues))
    rows = np.append(term_rows, cue_rows)
    features = np.append(term_indices, len(terms) + cue_indices)
    order = np.argsort(rows, kind="stable")
    return rows[order], features[order]


def _collect_sample(
    labelled_df: DataFrame, terms: Sequence[str], cues: Sequence[Voter]
) -> SparseSample:
    def featurize(chunk: pa.RecordBatch) -> pa.RecordBatch:
        rows, features = _extract_features(chunk["text"], terms, cues)
        offsets = np.searchsorted(rows, range(len(chunk) + 1))
        feature_lists = pa.ListArray.from_arrays(offsets, features.astype(np.int32))
        return chunk.select(["text_hash", "label"]).append_column(
            "features", feature_lists
        )

    features_df = map_chunks(
        labelled_df, featurize, "text_hash long, label double, features array<int>"
    )
    table = features_df.toArrow().sort_by("text_hash")
    feature_lists = table["features"].combine_chunks()
    rows = feature_lists.value_parent_indices().to_numpy()
    features = feature_lists.flatten().to_numpy()
    return SparseSample(
        table["label"].to_numpy(), rows, features, len(terms) + len(cues)
    )
