"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalized TF-IDF vector of character n-grams. Each language has several centroids,
fitted with spherical k-means, and a text is assigned the language of the centroid with the highest cosine similarity.
The prediction is rejected if its score is far below that of similarly sized training texts in the same language.

Only k-means runs on a sample. Document frequencies, centroid pruning and rejection thresholds use all labelled rows.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    create_map,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from gustline.llm.columns import sanitize_text
from gustline.llm.tasks import Columns, map_batches, map_groups, with_text_fields

UNDETERMINED = "und"

# N-grams of up to MAX_NGRAM characters are hashed into DIMENSIONS buckets. With MAX_LANGUAGES this bounds model size.
MAX_NGRAM = 3
DIMENSIONS = 2**16
MAX_LANGUAGES = 256

_HASH_MULTIPLIER = 0x9E3779B1
_KMEANS_PASSES = 10
# Oversample by this many texts so that no language ends up with an empty sample by chance.
_OVERSAMPLE_MARGIN = 30
# Number of histogram bins used to estimate the median cosine similarity.
_SCORE_STEPS = 100

# A sparse vector as (indices, values).
SparseVector = tuple[np.ndarray, np.ndarray]


@cache
def _letter_codes() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to a space."""
    codes = np.arange(0x110000, dtype=np.uint32)
    return np.where(np.strings.isalpha(codes.view("U1")), codes, np.uint32(ord(" ")))


def _ngram_counts(text: str) -> SparseVector:
    """Count hashed n-grams after lowercasing and collapsing non-letters to one space. Empty if there are no letters."""
    codes = _letter_codes().take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    )
    is_letter = codes != ord(" ")
    codes = codes[is_letter | np.append(is_letter.any(), is_letter[:-1])]
    hashes = [codes * _HASH_MULTIPLIER]
    for length in range(1, MAX_NGRAM):
        hashes.append((hashes[-1][:-1] + codes[length:]) * _HASH_MULTIPLIER)
    return np.unique(
        np.concatenate(hashes) // (2**32 // DIMENSIONS), return_counts=True
    )


def _tfidf_vector(text: str, idf: np.ndarray) -> SparseVector:
    """Return the L2-normalized TF-IDF vector. Sublinear TF scaling keeps heavily repeated words from dominating."""
    indices, counts = _ngram_counts(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(indices)
    return indices, weights / np.linalg.norm(weights)


def _cosine_similarities(vector: SparseVector, centroids: np.ndarray) -> np.ndarray:
    return vector[1] @ centroids.take(vector[0], axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, normalized centroids (one per column), their language labels, and rejection thresholds.

    A text's size bucket is the bit length of its distinct n-gram count. `least_scores` holds each language's
    thresholds by size bucket; thresholds for missing buckets are interpolated.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    least_scores: Mapping[str, Mapping[int, float]] = field(default_factory=dict)

    def nearest(self, text: str) -> tuple[int | None, float, int]:
        """Return the nearest centroid's index (or None), its cosine similarity, and the text's size bucket."""
        vector = _tfidf_vector(text, self.idf)
        size_bucket = len(vector[0]).bit_length()
        if not size_bucket or not self.languages:
            return None, 0.0, size_bucket
        similarities = _cosine_similarities(vector, self.centroids)
        return (
            int(similarities.argmax()),
            min(float(similarities.max()), 1.0),
            size_bucket,
        )

    def identify(self, text: str) -> tuple[str, float, bool]:
        """Return the predicted language, its score, and whether the prediction is rejected."""
        centroid, score, size_bucket = self.nearest(text)
        if centroid is None:
            return UNDETERMINED, score, not size_bucket
        language = self.languages[centroid]
        thresholds = sorted({0: 0.0, **self.least_scores.get(language, {})}.items())
        return (
            language,
            score,
            bool(score <= np.interp(size_bucket, *zip(*thresholds, strict=True))),
        )


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros(DIMENSIONS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            counts[_ngram_counts(text.as_py())[0]] += 1
    yield np.flatnonzero(counts), counts[counts > 0]


def _compute_idf(labelled: DataFrame, n_texts: int) -> np.ndarray:
    partials = map_batches(
        labelled.select("text"), _document_frequencies, "dimension bigint, n bigint"
    )
    totals = partials.groupBy("dimension").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(DIMENSIONS)
    counts[totals["dimension"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + n_texts) / (1 + counts))).astype(np.float32)


def _sample_per_language(
    labelled: DataFrame, n_distinct: Mapping[str, int], limit: int
) -> DataFrame:
    """Sample up to `limit` distinct texts per language by hash, prefiltering so only slightly more are shuffled."""
    fractions = {
        lang: (1.2 * limit + _OVERSAMPLE_MARGIN) / n for lang, n in n_distinct.items()
    }
    fraction = create_map(
        *(lit(value) for entry in fractions.items() for value in entry)
    )[col("lang")]
    sample_key = shiftrightunsigned(xxhash64(lit("sample"), "text"), 11) / 2**53
    rank = row_number().over(Window.partitionBy("lang").orderBy(sample_key, "text"))
    return (
        labelled.filter(sample_key <= fraction)
        .distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= limit)
    )


def _compute_centroids(
    vectors: list[SparseVector], assignments: np.ndarray
) -> np.ndarray:
    sums = np.zeros((DIMENSIONS, assignments.max() + 1), np.float32)
    for (indices, weights), cluster in zip(vectors, assignments, strict=True):
        sums[indices, cluster] += weights
    sums = sums[:, np.unique(assignments)]
    return np.ascontiguousarray(sums / np.linalg.norm(sums, axis=0))


def _fit_spherical_kmeans(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray, n_centroids: int
) -> Iterator[Columns]:
    """Fit spherical k-means on one language's sample, starting from random cluster assignments."""
    vectors_by_rank = {}
    for batch in batches:
        language = batch["lang"][0].as_py()
        vectors_by_rank.update(
            zip(
                batch["rank"].to_pylist(),
                (_tfidf_vector(text.as_py(), idf) for text in batch["text"]),
            )
        )
    vectors = [vectors_by_rank[rank] for rank in sorted(vectors_by_rank)]
    centroids = _compute_centroids(vectors, np.arange(len(vectors)) % n_centroids)
    for _ in range(_KMEANS_PASSES):
        centroids = _compute_centroids(
            vectors,
            np.array(
                [_cosine_similarities(vector, centroids).argmax() for vector in vectors]
            ),
        )
    yield [language], [centroids.tobytes()]


def _map_texts(texts: pa.Array, judge: Callable[[str], tuple]) -> Columns:
    return list(zip(*(judge(text.as_py()) for text in texts), strict=True))


def _weighted_median(counts: Counter) -> int:
    values = sorted(counts)
    return values[
        np.searchsorted(
            np.cumsum([counts[value] for value in values]), counts.total() / 2
        )
    ]


def _calibrate(
    model: LanguageModel, labelled: DataFrame, tolerance: float
) -> LanguageModel:
    """Compute rejection thresholds and prune centroids that mostly match other languages, e.g. due to label noise."""
    scored = with_text_fields(
        labelled,
        partial(_map_texts, judge=model.nearest),
        "centroid int, score double, size int",
    )
    matches_label = lit(list(model.languages))[col("centroid")] == col("lang")
    score_counts = scored.groupBy(
        "centroid", matches_label, "size", floor(col("score") * _SCORE_STEPS)
    ).count()
    net_correct = np.zeros(len(model.languages))
    histograms = defaultdict(Counter)
    for centroid, is_correct, size_bucket, score_bin, n in score_counts.collect():
        net_correct[centroid] += n if is_correct else -n
        if is_correct:
            histograms[model.languages[centroid], size_bucket][score_bin] += n

    thresholds = defaultdict(dict)
    for (language, size_bucket), counts in histograms.items():
        thresholds[language][size_bucket] = (
            tolerance * _weighted_median(counts) / _SCORE_STEPS
        )
    languages = np.array(model.languages, dtype=object)
    is_best = net_correct == [
        net_correct[languages == language].max() for language in languages
    ]
    keep_indices = np.flatnonzero((net_correct > 0) | is_best)
    return LanguageModel(
        model.idf,
        model.centroids.take(keep_indices, axis=1),
        tuple(languages[keep_indices]),
        dict(thresholds),
    )


def fit_languages(
    docs: DataFrame,
    n_centroids: int = 4,
    sample_per_language: int = 1000,
    tolerance: float = 0.4,
) -> LanguageModel:
    """Fit a model on rows with a non-null `lang` and at least one letter in `text`. Other columns are ignored.

    Fits up to `n_centroids` centroids per language on at most `sample_per_language` distinct texts. The model rejects
    a text whose score is at most `tolerance` times the median score for its language and size bucket.
    Returns a model with no languages if there are no valid rows. Raises `ValueError` if there are more than
    `MAX_LANGUAGES` languages.
    """
    labelled = docs.select(col("lang").cast("string"), sanitize_text().alias("text"))
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = labelled.groupBy("lang").agg(count("*"), approx_count_distinct("text"))
    counts = counts.limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not counts:
        return LanguageModel(
            np.ones(DIMENSIONS, np.float32), np.zeros((DIMENSIONS, 0), np.float32), ()
        )

    idf = _compute_idf(labelled, sum(n for _, n, _ in counts))
    sample = _sample_per_language(
        labelled,
        {lang: n_distinct for lang, _, n_distinct in counts},
        sample_per_language,
    )
    fit_kmeans = partial(_fit_spherical_kmeans, idf=idf, n_centroids=n_centroids)
    fitted = sorted(
        map_groups(
            sample, ["lang"], fit_kmeans, "lang string, centroids binary"
        ).collect()
    )
    centroids = {
        lang: np.frombuffer(data, np.float32).reshape(DIMENSIONS, -1)
        for lang, data in fitted
    }
    languages = tuple(
        lang for lang, lang_centroids in centroids.items() for _ in lang_centroids.T
    )
    return _calibrate(
        LanguageModel(idf, np.hstack(list(centroids.values())), languages),
        labelled,
        tolerance,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its cosine similarity `score` (0 to 1) and a `rejected` flag, based only on `text`.

    Rejected texts still get their nearest language, with ties broken by language name. Texts that are null or have
    no letters are labelled `und`, scored 0 and rejected. A model with no languages labels every text `und` but only
    rejects those that are null or have no letters. Each row, including duplicates, is classified independently and
    without truncation. Existing columns are preserved unless an output column has the same name. Empty input
    produces empty output.
    """
    ddl = "lang_pred string, score double, rejected boolean"
    return with_text_fields(docs, partial(_map_texts, judge=model.identify), ddl)
