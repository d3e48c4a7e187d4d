"""Toxicity scoring with a model trained on confirmed toxic documents and the unlabelled corpus.

Moderation yields confirmed positives but few reliable negatives, so no document is labelled clean.
A term is a word or a word prefix, which approximates stemming. Spark computes each term's document
frequency over the whole corpus; terms that are significantly more frequent in confirmed documents
are then weighted by positive-unlabelled learning. A document's score is its maximum passage score,
so a long clean text cannot dilute a toxic passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokentide.functions.sql import literal, named_columns
from tokentide.llm import positive_unlabelled
from tokentide.llm.arrays.batches import map_batches, with_computed_columns
from tokentide.llm.arrays.hashing import LittleEndianReader, hash_slices, mix64
from tokentide.llm.arrays.ragged import Ragged, run_start_mask, lengths_to_offsets
from tokentide.llm.arrays.shingles import WHITE_SPACE, find_words
from tokentide.llm.documents import TEXT
from tokentide.llm.positive_unlabelled import Examples, LinearModel
from tokentide.runtime import stored

THRESHOLD = 0.3

_TERM_BITS = 22
_TERMS = 1 << _TERM_BITS
_STEM_BYTES = (4, 5, 6, 7)
_PASSAGE_WORDS = 1024

# Term rates are per this many words. Half of it is added to each passage's length to smooth short passages.
_RATE_WORDS = 200

# Minimum log-likelihood ratios for a term to count as over-represented in confirmed documents. Far fewer terms
# are ever used heavily, so the second test makes fewer comparisons and can use a lower threshold.
_MIN_EVIDENCE = 7.0
_MIN_HEAVY_USE_EVIDENCE = 4.0
_WEIGHT_VARIANCE = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """The selected hashed ``terms``, in ascending order, and a linear model with one weight per term."""

    terms: np.ndarray
    linear: LinearModel

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "ToxicityModel":
        """Load a model serialised by ``to_table``."""
        terms, weights, bias = model_df.select("terms", "weights", "bias").first()
        return cls(
            np.array(terms, np.int64), LinearModel(np.array(weights, np.float64), bias)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to one row of ``terms``, ``weights`` and ``bias``, for reuse across corpora."""
        columns = {
            "terms": [self.terms],
            "weights": [self.linear.weights],
            "bias": [self.linear.bias],
        }
        return spark.createDataFrame(pa.table(columns))


def train_toxicity(
    docs: DataFrame, confirmed: DataFrame, prior: float, most_examples: int = 50_000
) -> ToxicityModel:
    """Train a toxicity model on ``docs``, using documents whose ``doc_id`` is in ``confirmed`` as positives.

    ``prior`` is the fraction of all documents that are toxic. Terms are counted over all documents. The
    weights are fitted on a hash-based sample of at most ``most_examples`` confirmed documents and at most
    as many from the whole corpus. Null, duplicate and unmatched confirmed ids are ignored. If there are
    no confirmed documents, the model classifies nothing as toxic.
    """
    if not 0 < prior < 1:
        raise ValueError("The prior must be between 0 and 1.")
    confirmed_ids = (
        confirmed.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(most_examples)
    )
    confirmed_flags = F.broadcast(
        stored(confirmed_ids).select("doc_id", *named_columns(mark="true"))
    )
    texts = docs.select("doc_id", *named_columns(text=TEXT)).join(
        confirmed_flags, "doc_id", "left"
    )
    texts = texts.select(
        "doc_id", "text", *named_columns(is_confirmed="mark IS NOT NULL")
    )
    n_documents, n_confirmed = texts.selectExpr(
        "count(*)", "count_if(is_confirmed)"
    ).first()
    if not n_confirmed:
        return ToxicityModel(np.zeros(0, np.int64), LinearModel(np.zeros(0), -np.inf))

    terms = _select_informative_terms(texts, n_confirmed / n_documents, prior)
    examples, is_confirmed = _sample_training_examples(
        texts, terms, most_examples / n_documents, most_examples
    )
    penalty = prior / n_confirmed / _WEIGHT_VARIANCE
    return ToxicityModel(
        terms,
        positive_unlabelled.fit(examples, is_confirmed, len(terms), prior, penalty),
    )


def estimate_prior(audit_sample: DataFrame) -> float:
    """Estimate the toxic fraction from a random sample with ``toxic`` as 1, 0 or null, smoothed to avoid 0 and 1."""
    n_toxic, n_labelled = audit_sample.selectExpr(
        "count_if(toxic = 1)", "count(toxic)"
    ).first()
    return (n_toxic + 0.5) / (n_labelled + 1)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 that depends only on the row's full text.

    Null or empty text scores the same as text with no informative terms. Empty input returns an empty DataFrame.
    """

    def score_batch(column: pa.Array) -> tuple[np.ndarray]:
        return (
            model.linear.probabilities(
                _build_examples(Ragged.of_bytes(column), model.terms)
            ),
        )

    return with_computed_columns(docs, TEXT, score_batch, "score DOUBLE")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their original columns."""
    scored = score_toxicity(docs.select("text", *named_columns(row="struct(*)")), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def _extract_terms(
    texts: Ragged,
) -> tuple[Ragged, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Return each text's words, plus word indices and term hashes for whole words and for each prefix length."""
    data, words, lengths = find_words(texts, WHITE_SPACE + punctuation.encode())

    def iter_term_hashes() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield np.arange(len(lengths)), hash_slices(data, words.values, lengths)
        prefixes = LittleEndianReader(data).at(words.values, 8)
        for prefix_length in _STEM_BYTES:
            word_indices = np.flatnonzero(lengths >= prefix_length)
            yield word_indices, mix64(prefixes[word_indices] << 64 - 8 * prefix_length)

    return words, (
        (indices, (hashes >> 64 - _TERM_BITS).view(np.int64))
        for indices, hashes in iter_term_hashes()
    )


def _select_informative_terms(
    texts: DataFrame, confirmed_fraction: float, prior: float
) -> np.ndarray:
    """Select terms significantly over-represented in confirmed documents. Hashing bounds the vocabulary size.

    Each term is tested twice: on all documents containing it, and on those that use it heavily (more
    than once and at a rate of at least one). The second test finds stems shared with harmless words.
    A minimum effect size also applies: the documents' toxic rate must be a quarter of the way from the
    prior to 1. Otherwise, negligible associations would be significant in a large corpus.
    """

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        doc_counts = np.zeros((2, 2 * _TERMS), np.int32)
        for batch in batches:
            words, term_groups = _extract_terms(Ragged.of_bytes(batch["text"]))
            word_to_doc = words.row_numbers()
            pairs = np.sort(
                np.concatenate(
                    [
                        terms << 32 | word_to_doc[indices]
                        for indices, terms in term_groups
                    ]
                )
            )
            run_starts = np.flatnonzero(run_start_mask(pairs))
            pairs, term_counts = pairs[run_starts], np.diff(
                run_starts, append=len(pairs)
            )
            terms, doc_indices = pairs >> 32, pairs & 0xFFFFFFFF
            is_heavy = (term_counts > 1) & (
                _compute_term_rates(term_counts, words.lengths[doc_indices]) >= 1
            )
            flat_indices = (
                batch["is_confirmed"].to_numpy(zero_copy_only=False)[doc_indices]
                * (2 * _TERMS)
                + terms
            )
            np.add.at(
                doc_counts.ravel(),
                np.append(flat_indices, flat_indices[is_heavy] + _TERMS),
                np.int32(1),
            )
        observed = np.flatnonzero(doc_counts.any(axis=0))
        yield observed % _TERMS, observed >= _TERMS, *doc_counts[:, observed]

    def build_llr_component(count_col: str, expected_fraction: float) -> str:
        return f"coalesce({count_col} * ln(try_divide({count_col}, (others + confirmed) * {literal(expected_fraction)})), 0)"

    log_likelihood_ratio = f"{build_llr_component('confirmed', confirmed_fraction)} + {build_llr_component('others', 1 - confirmed_fraction)}"
    min_fraction = confirmed_fraction * (1 + (1 / prior - 1) / 4)
    schema = "term INT, is_heavy BOOLEAN, others INT, confirmed INT"
    informative_terms = (
        map_batches(texts.select("text", "is_confirmed"), count_documents, schema)
        .groupBy("term", "is_heavy")
        .agg(*named_columns(others="sum(others)", confirmed="sum(confirmed)"))
        .filter(
            f"confirmed > 1 AND confirmed >= (others + confirmed) * {literal(min_fraction)}"
        )
        .filter(
            f"{log_likelihood_ratio} >= IF(is_heavy, {_MIN_HEAVY_USE_EVIDENCE}, {_MIN_EVIDENCE})"
        )
    )
    return np.unique(
        informative_terms.select("term").toArrow()["term"].to_numpy()
    ).astype(np.int64)


def _compute_term_rates(term_counts: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return term_counts * _RATE_WORDS / (word_counts + _RATE_WORDS / 2)


def _build_examples(texts: Ragged, informative_terms: np.ndarray) -> Examples:
    """Split each text into equal-length passages and compute each informative term's log-scaled rate per passage."""
    words, term_groups = _extract_terms(texts)
    passages_per_text = words.lengths // _PASSAGE_WORDS + 1
    offsets = lengths_to_offsets(passages_per_text)
    is_informative = np.zeros(_TERMS, bool)
    is_informative[informative_terms] = True

    flat_indices = []
    for word_indices, terms in term_groups:
        matches = np.flatnonzero(is_informative[terms])
        doc_indices = (
            np.searchsorted(words.offsets, word_indices[matches], side="right") - 1
        )
        passage_in_doc = (
            (word_indices[matches] - words.starts[doc_indices])
            * passages_per_text[doc_indices]
            // words.lengths[doc_indices]
        )
        flat_indices.append(
            (offsets[doc_indices] + passage_in_doc) * _TERMS
            + np.searchsorted(informative_terms, terms[matches])
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    passages, features = np.divmod(flat_indices, _TERMS)
    lengths = np.repeat(words.lengths / passages_per_text, passages_per_text)[passages]
    return Examples(
        offsets, passages, features, np.log1p(_compute_term_rates(counts, lengths))
    )


def _sample_training_examples(
    texts: DataFrame, terms: np.ndarray, fraction: float, most_examples: int
) -> tuple[Examples, np.ndarray]:
    """Return sampled examples and a mask of the confirmed ones. Confirmed documents may also be sampled as unlabelled."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            offsets, passages, features, values = _build_examples(
                Ragged.of_bytes(batch["text"]), terms
            )
            feature_offsets = np.searchsorted(passages, offsets)
            passage_in_doc = passages - np.repeat(
                offsets[:-1], np.diff(feature_offsets)
            )
            list_columns = (
                Ragged(column, feature_offsets).to_lists()
                for column in (passage_in_doc, features, values)
            )
            yield batch["is_confirmed"], batch["lot"], np.diff(offsets), *list_columns

    is_sampled = f"lot < {literal(fraction)}"
    hashed_docs = texts.select(
        "text",
        "is_confirmed",
        *named_columns(lot=f"pmod(xxhash64(doc_id, text), {2**52}) / {2**52}"),
    )
    schema = """is_confirmed BOOLEAN, lot DOUBLE, n_passages INT,
        passages ARRAY<INT>, features ARRAY<INT>, values ARRAY<DOUBLE>"""
    features_df = stored(
        map_batches(
            hashed_docs.filter(f"is_confirmed OR {is_sampled}"),
            extract_features,
            schema,
        )
    )
    confirmed, unlabelled = (
        features_df.filter(condition).orderBy("lot").limit(most_examples).toArrow()
        for condition in ("is_confirmed", is_sampled)
    )

    rows = pa.concat_tables([confirmed, unlabelled]).combine_chunks().to_batches()[0]
    offsets = lengths_to_offsets(rows["n_passages"].to_numpy())
    passage_in_doc, features, values = (
        rows[name].flatten().to_numpy() for name in ("passages", "features", "values")
    )
    passages = passage_in_doc + np.repeat(
        offsets[:-1], rows["passages"].value_lengths()
    )
    return Examples(offsets, passages, features, values), np.arange(len(rows)) < len(
        confirmed
    )
